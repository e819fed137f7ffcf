"""Licence recognition by sentence rules.

Texts are cut into sentences, which are normalised to small letters and digits. Known
licence sentences have identifiers, also with another holder or project in them, and each licence has rules: identifiers that must
follow each other in this order, with any text between them. All of it is one
expression over a row, so documents are neither joined nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table

# Licence sentences as published, in small letters and digits, by identifier.
SENTENCES = {
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software"
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "apache-short": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl-free": "this program is free software",
    "gpl-3-later": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
        "free software foundation either version 3 of the license or at your option any later version"
    ),
    "gpl-3-short": "this work is licensed under the gnu general public license version 3",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "cc-by-short": "licensed under cc by 4 0",
    "cc-by-sa-short": "licensed under cc by sa 4 0",
    "cc-by-nc-short": "licensed under cc by nc 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "spdx": "spdx license identifier",
    "name-mit": "mit",
    "name-apache": "apache 2 0",
    "name-gpl-3": "gpl 3 0 only",
    "reserved": "all rights reserved",
}

# Licences with their rules. A rule matches if its sentences occur in this order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("spdx", "name-mit")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-header", "apache-use")),
    ("Apache-2.0", ("spdx", "name-apache")),
    ("GPL-3.0", ("gpl-3-short",)),
    ("GPL-3.0", ("gpl-free", "gpl-3-later")),
    ("GPL-3.0", ("spdx", "name-gpl-3")),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("all-rights-reserved", ("reserved",)),
)
# Licences by SPDX identifier, with the other names that statements give them.
NAMES = {
    "MIT": ("mit", "expat"),
    "ISC": ("isc",),
    "0BSD": ("0bsd", "bsd zero clause"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"),
    "Apache-2.0": ("apache 2 0", "apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2"),
    "MPL-1.1": ("mpl 1 1", "mozilla public license version 1 1", "mozilla public license 1 1"),
    "MPL-2.0": ("mpl 2 0", "mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0"),
    "EPL-1.0": ("epl 1 0", "eclipse public license version 1 0", "eclipse public license 1 0"),
    "EPL-2.0": ("epl 2 0", "eclipse public license version 2 0", "eclipse public license 2 0"),
    "CDDL-1.0": ("cddl 1 0", "common development and distribution license 1 0"),
    "EUPL-1.2": ("eupl 1 2", "european union public licence 1 2", "european union public license 1 2"),
    "BSL-1.0": ("bsl 1 0", "boost software license version 1 0", "boost software license 1 0", "boost software"),
    "Artistic-2.0": ("artistic 2 0", "artistic license 2 0"),
    "Zlib": ("zlib",),
    "Unlicense": ("unlicense",),
    "WTFPL": ("wtfpl",),
    "OFL-1.1": ("ofl 1 1", "sil open font license version 1 1", "sil open font license 1 1"),
    "CC0-1.0": ("cc0 1 0", "cc0", "cc0 1 0 universal", "creative commons zero", "creative commons zero v1 0 universal"),
}
for _short, _long in (("by", "attribution"), ("by-sa", "attribution sharealike"), ("by-nc", "attribution noncommercial"),
                      ("by-nd", "attribution noderivatives"), ("by-nc-sa", "attribution noncommercial sharealike"),
                      ("by-nc-nd", "attribution noncommercial noderivatives")):
    for _version in ("3.0", "4.0"):
        _digits = _version.replace(".", " ")
        NAMES[f"CC-{_short.upper()}-{_version}"] = (
            f"cc {_short.replace('-', ' ')} {_digits}", f"creative commons {_long} {_digits}",
            f"creative commons {_long} {_digits} international",
        )
# The GNU licences name a family and a version, in statements, headers and titles.
for _short, _long, _versions in (
    ("GPL", "gnu general public license", {"2.0": "june 1991", "3.0": "29 june 2007"}),
    ("LGPL", "gnu lesser general public license", {"2.1": "february 1999", "3.0": "29 june 2007"}),
    ("AGPL", "gnu affero general public license", {"3.0": "19 november 2007"}),
):
    _grant = f"you can redistribute it and or modify it under the terms of the {_long}"
    SENTENCES[f"{_short.lower()}-grant"] = f"{_grant} as published by the free software foundation"
    SENTENCES[f"{_short.lower()}-title"] = _long
    for _version, _date in _versions.items():
        _name, _low = f"{_short}-{_version}", _short.lower()
        _number = _version.removesuffix(".0").replace(".", " ")
        _digits = _version.replace(".", " ")
        _numbers = dict.fromkeys((_number, _digits))
        NAMES[_name] = tuple(
            name
            for n in _numbers
            for name in (f"{_low} {n}", f"{_low} v{n}", f"{_low}v{n}", f"gnu {_low} v{n}", f"gnu {_low}v{n}", f"gnu {_low} version {n}",
                         f"{_long} version {n}", f"{_long} v{n}", f"{_low} {n} only", f"{_low} {n} or later", f"{_long} version {n} or later")
        )
        _later = f"either version {_number} of the license or at your option any later version"
        SENTENCES[f"later-{_number}"] = _later
        SENTENCES[f"dated-{_number}-{_date}"] = f"version {_number} {_date}"
        if _name != "GPL-3.0":
            SENTENCES[f"{_low}-{_number}-later"] = f"{SENTENCES[f'{_low}-grant']} {_later}"
            RULES = ((_name, ("gpl-free", f"{_low}-{_number}-later")), *RULES)
        SENTENCES[f"{_low}-{_number}-only"] = f"{_grant} version {_number} as published by the free software foundation"
        RULES = (
            (_name, (f"{_low}-grant", f"later-{_number}")), (_name, (f"{_low}-title", f"dated-{_number}-{_date}")),
            (_name, (f"{_low}-{_number}-only",)), *RULES,
        )
SENTENCES |= {
    "apache-title": "apache license",
    "apache-dated": "version 2 0 january 2004",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-title": "mozilla public license version 2 0",
    "cc0-title": "cc0 1 0 universal",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}
RULES = (
    ("Apache-2.0", ("apache-title", "apache-dated")), ("MPL-2.0", ("mpl-header",)), ("MPL-2.0", ("mpl-title",)),
    ("CC0-1.0", ("cc0-title",)), ("Unlicense", ("unlicense-grant",)), *RULES,
)
_known = set(SENTENCES.values())
for _name, _names in NAMES.items():
    for _form, _before in (("name", ""), ("under", "licensed under ")):
        for _i, _text in enumerate(_names):
            if _before + _text not in _known:
                SENTENCES[f"{_form}-{_name}-{_i}"] = _before + _text
_by_text = {text: name for name, text in SENTENCES.items()}
RULES = (
    *((name, ("spdx", _by_text[text])) for name, names in NAMES.items() for text in names),
    *((name, (_by_text[f"licensed under {text}"],)) for name, names in NAMES.items() for text in names),
    *RULES,
)
# What differs between statements of one licence, and the form in which they are known.
VARIANTS = (
    (
        r"^(?:(?:(?:this|the|all|our) (?:[\p{L}\p{N}]+ ){1,4}?|[\p{L}\p{N}]+ )(?:is|are) )?(?:licensed|released|distributed|published|"
        r"available|made available) under (?:the )?(?:(?:terms|conditions) of )?(?:the |an? )?(.+?)(?: licen[sc]e)?$",
        "licensed under $1",
    ),
    (r"^neither the names? (?:of )?.+ nor the names of .*contributors may be used", "neither the name of the copyright holder nor the names of its contributors may be used"),
    (r"^(?:this|the)? ?(?:[\p{L}\p{N}]+ ){1,5}is free software$", "this program is free software"),
)
# A licence is not reported beside one that contains its rules or overrides it.
OVERRIDES = {"BSD-2-Clause": ("BSD-3-Clause",), "all-rights-reserved": tuple(dict.fromkeys(name for name, _ in RULES[:-1]))}

_END = "\u001e"


def normalised_sentences(text) -> F.Column:
    """The sentences of a text; those that run over several lines are followed by their lines."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r" (?:OR|AND) (?<=SPDX-License-Identifier:[^\n]{0,99})", _END)
    marked = F.regexp_replace(text, r"[.!?;:]+(?=\s|$)|\n\s*\n", _END)
    plain = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}\n{_END}]+", " ")

    def with_lines(sentence):
        lines = F.split(sentence, "\n")
        return F.when(F.size(lines) > 1, F.concat(F.array(F.replace(sentence, F.lit("\n"), F.lit(" "))), lines)).otherwise(lines)

    return F.flatten(F.transform(F.split(F.trim(plain), _END), lambda sentence: with_lines(F.trim(sentence, F.lit(" \n")))))


def license_sentences(text) -> F.Column:
    """The known licence sentences of a text in order: an array of ``place, sentence``."""
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])

    def look_up(sentence, place):
        plain = F.trim(F.regexp_replace(sentence, " +", " "))
        usual = plain
        for pattern, form in VARIANTS:
            usual = F.regexp_replace(usual, pattern, form)
        usual = F.when(plain.rlike(" under |^neither the name|is free software$"), F.element_at(known, usual))
        found = F.coalesce(F.element_at(known, plain), usual)
        return F.when(F.length(sentence) <= 2 * max(map(len, SENTENCES.values())), F.struct(place.alias("place"), found.alias("sentence")))

    return F.filter(F.transform(normalised_sentences(text), look_up), lambda x: x["sentence"].isNotNull())


def _follows(sentences, rule: tuple[str, ...]) -> F.Column:
    """Whether the sentences of ``rule`` occur in order."""
    wanted = F.array(*[F.lit(name) for name in rule])
    reached = F.aggregate(
        sentences, F.lit(0), lambda n, name: F.when(F.get(wanted, n) == name, n + 1).otherwise(n)
    )
    return reached == len(rule)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences that documents state: a row for each document and licence.

    ``docs`` has ``doc_id, text``. Returns ``doc_id, license, sentences`` (the known
    sentences of the document in order) and ``first_place`` (where among its
    sentences the first one stands). Null and empty texts state none. Repeated
    rows are reported each.
    """
    found = docs.select("doc_id", license_sentences(F.col("text")).alias("found")).filter(F.size("found") > 0)
    names = [name for name in dict.fromkeys(name for name, _ in RULES)]
    stated = {}
    for name in names:
        rules = [_follows(F.col("found.sentence"), rule) for licence, rule in RULES if licence == name]
        stated[name] = F.greatest(*rules, F.lit(False))
    flags = found.select("*", *[stated[name].alias(name) for name in names])
    licences = [
        F.when(F.col(f"`{name}`") & ~F.greatest(F.lit(False), F.lit(False), *[F.col(f"`{x}`") for x in OVERRIDES.get(name, ())]), F.lit(name))
        for name in names
    ]
    return flags.select(
        "doc_id",
        F.explode(F.array_compact(F.array(*licences))).alias("license"),
        F.col("found.sentence").alias("sentences"),
        F.col("found")[0]["place"].alias("first_place"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document states: ``doc_id, license, sentences, first_place``."""
    return find_licenses(read_corpus_table(spark, folder, "documents"))
