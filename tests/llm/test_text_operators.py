"""Decontamination, licences, chats, page text and nearest vectors on small made-up rows."""

import numpy as np

from ledgerlake.llm.chat_format import format_conversations
from ledgerlake.llm.decontamination import drop_leaking_documents, find_leaks
from ledgerlake.llm.licenses import find_licenses
from ledgerlake.llm.page_text import extract_text, induce_wrapper, page_texts

QUESTION = "He said that Anna bought 12 apples for 30 dollars and then 12 more pears on the way home."


def test_leaks_are_found_with_other_values_if_these_are_consistent(spark, docs, nothing):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    changed = QUESTION.replace("Anna", "Bert").replace("12", "15").replace("30", "40")
    texts = [QUESTION, f"x. {changed} y", changed.replace("15 more", "16 more"), None, "", "he said that " * 9]
    rows = spark.createDataFrame(list(enumerate([*texts, QUESTION])), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["changed_values"]) for r in find_leaks(rows, benchmark).collect()}
    assert found == {(0, 1, 0), (1, 1, 3), (6, 1, 0)}
    assert {r["doc_id"] for r in drop_leaking_documents(rows, benchmark).collect()} == {2, 3, 4, 5}
    assert drop_leaking_documents(docs, benchmark).count() == docs.count()
    assert find_leaks(nothing, benchmark).count() == 0
    assert find_leaks(rows, benchmark.limit(0)).count() == 0


def _leaks(spark, item, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(r["doc_id"] for r in find_leaks(rows, spark.createDataFrame([(1, item)], "item_id long, text string")).collect())


def test_leaks_with_a_word_more_or_less_and_partial_copies_are_found(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    words[4] = words[30] = "12"
    more, less = [*words[:20], "really", *words[20:]], words[:20] + words[21:]
    part = [*words[:28], *"other text that has here 99 where the item has its own value".split()]
    part[30] = "99"
    assert _leaks(spark, " ".join(words), *map(" ".join, (more, less, part, words[:12]))) == [0, 1, 2]


def test_leaks_with_names_at_sentence_starts_are_found(spark):
    item = "Anna has 12 apples. Anna gives 5 to Bert. How many apples does Anna have?"
    tom, ann = item.replace("Anna", "Tom"), item.replace("Anna", "Mary Ann")
    mixed = item.replace("Anna gives", "Tom gives")
    assert _leaks(spark, item, item, tom, ann, mixed, f"So. {tom} Seven.", "Anna has 12 apples. Bert likes pears.") == [0, 1, 2, 4]
    short = "the quick fox runs over a small hill and then sleeps there until the morning"
    assert _leaks(spark, short, short.replace("hill", "rock"), "a small hill and then nothing was to be seen") == [0]


def test_long_rows_of_capitalised_words_and_short_items(spark):
    names = "Anna Maria " * 10_000
    assert _leaks(spark, QUESTION, f"{names} {QUESTION}", names) == [0]
    item = "who wrote the red 12 book"
    texts = [f"x {item} y", item.replace("12", "13"), item.replace("red", "old"), "who wrote the red 12"]
    assert _leaks(spark, item, *texts) == [0]
    assert _leaks(spark, "what now?", "what now", "so what now then", "what") == [0]


def test_licences_follow_their_rules(spark, docs):
    texts = ["a\nAll rights reserved.\nb", "// SPDX-License-Identifier: MIT\nx", "MIT. SPDX-License-Identifier", None, "",
             "All rights reserved. Released under the MIT License."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["license"]) for r in find_licenses(rows).collect()}
    assert got == {(0, "all-rights-reserved"), (1, "MIT"), (5, "MIT")}
    assert find_licenses(docs).count() == 0


def test_usual_licences_are_known_with_other_holders_and_projects(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.\n3. Neither the name of the "
        "University nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    )
    gpl = (
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "This project is licensed under the MIT License.": {"MIT"}, "This work is not licensed under the MIT License.": set(),
        bsd: {"BSD-3-Clause"}, gpl.format("", "2"): {"GPL-2.0"}, gpl.format("Lesser ", "2.1"): {"LGPL-2.1"},
        "# SPDX-License-Identifier: MPL-2.0\nx": {"MPL-2.0"}, "// SPDX-License-Identifier: MIT OR Apache-2.0\nx": {"MIT", "Apache-2.0"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007\n\nx": {"AGPL-3.0"},
        "SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0"}, "The data are released under CC0 1.0.": {"CC0-1.0"},
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: set() for i in range(len(texts))}
    for r in find_licenses(rows).collect():
        got[r["doc_id"]].add(r["license"])
    assert list(got.values()) == list(texts.values())


def test_replies_follow_what_they_quote(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "user", "Hello there.\nHow are you?"), (1, 1, "user", "Unrelated"), (1, 2, "assistant", "> How are you?\nFine"),
        (1, 3, "user", "> Fine\n>> How are you?\nGood"), (1, 4, None, None), (None, 0, "user", "> Fine"), (2, 0, "user", "> Fine\nok"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["thread"], r["reply_to"], r["text"]) for r in format_conversations(messages).collect()}
    assert got == {
        (1, 0): (0, None, "Hello there.\nHow are you?"), (1, 1): (1, None, "Unrelated"), (1, 2): (0, 0, "Fine"),
        (1, 3): (0, 2, "Good"), (1, 4): (4, None, ""), (None, 0): (0, None, ""), (2, 0): (0, None, "ok"),
    }
    assert format_conversations(messages.limit(0)).count() == 0


def test_quotes_wrapped_anew_cut_out_or_nested_are_linked(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "user", "We could meet at the old station on Monday. Or is the harbour better for you?"), (1, 1, "user", "Unrelated"),
        (1, 2, "user", "> We could meet at the old\n> station on Monday. Or is the\n> harbour better for you?\nThe harbour"),
        (1, 3, "user", "> Or is the harbour better for you?\nNo"), (1, 4, "user", "Monday suits me well"),
        (1, 5, "user", "> Monday suits me well\n>> Unrelated\nGood"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["turn"]: r["reply_to"] for r in format_conversations(messages).collect()}
    assert got == {0: None, 1: None, 2: 0, 3: 0, 4: 1, 5: 4}


def test_page_text_is_the_article_alone(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav>menu</nav>"
        "<div class='cookie-notice'>We use cookies</div><div class=story><h1>{0}</h1><p>{0} &amp; more<p>second<br>line {0}"
        "<form>mail</form><div class=comments><p>nice {0}</div></div><aside>{0}</aside><footer>f</footer></body></html>"
    )
    urls = ["https://a.example.com/1", "https://a.example.com/2", None, "https://a.example.com/3", "https://b.example.com/"]
    pages = [page.format("One thing"), page.format("Two things"), page.format("Three"), None, ""]
    rows = spark.createDataFrame([(i, u, p, "x") for i, (u, p) in enumerate(zip(urls, pages, strict=True))],
                                 "page_id long, url string, html string, region string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_texts(rows).collect()}
    want = ["{0}\n\n{0} & more\n\nsecond line {0}".format(x) for x in ("One thing", "Two things", "Three")] + ["", ""]
    assert got == {i: (text, len(text)) for i, text in enumerate(want)}
    assert page_texts(rows.limit(0)).count() == 0


def test_articles_of_several_sections_are_kept_whole():
    shapes = [
        "<article><section><p>{0} begins</p></section><section><p>{0} goes on for longer</p></section></article>",
        "<div class=story><div>{0} begins</div><div>{0} goes on for longer</div></div>",
    ]
    for shape in shapes:
        pages = [f"<body><nav>menu</nav>{shape.format(x)}</body>" for x in ("Spring", "The summer", "An autumn")]
        wrapper = induce_wrapper(pages)
        assert [extract_text(page, wrapper) for page in pages] == [
            f"{x} begins\n\n{x} goes on for longer" for x in ("Spring", "The summer", "An autumn")
        ]


def _texts(shape, *articles):
    pages = [f"<body><nav>menu</nav>{shape.format(*x)}</body>" for x in articles]
    wrapper = induce_wrapper(pages)
    return [extract_text(page, wrapper).split("\n\n") for page in pages]


def test_wrappers_with_telling_names_keep_the_article():
    articles = [("Spring", "It rains a lot in April"), ("Heat", "The sea was warm all through August")]
    want = [list(x) for x in articles]
    assert _texts("<div class='content with-sidebar'><h1>{0}</h1><p>{1}</p></div>", *articles) == want
    assert _texts("<form><article><h2 class=section-header>{0}</h2><p>{1}</p></article></form>", *articles) == want
    assert _texts("<form><article><h2 class=section-header>{0}</h2><p>{1}</p></article></form>", articles[0]) == want[:1]
    assert _texts("<h1>{0}</h1><div class=page-form><p>{1}</p></div>", *articles) == want


def test_titles_stay_and_constant_text_goes():
    articles = [("Spring", "Rain", "It rains a lot in April. " * 20), ("Heat", "Sun", "The sea was warm all through August. " * 20)]
    shape = "<article><h1>{0}</h1><p>{1}</p><p>Read it in our shop</p><div class=body><p>{2}</p></div><div class=x>All texts are free</div></article>"
    assert _texts(shape, *articles) == [[a, b, c.strip()] for a, b, c in articles]
    # An edited copy of an article does not make the article a template.
    edited = ("Spring", "Rain", articles[0][2].replace("April", "May", 1))
    assert _texts("<article><h1>{0}</h1><p>{1}</p><p>{2}</p></article>", articles[0], edited)[0] == ["Spring", "Rain", articles[0][2].strip()]


def test_stray_quotes_in_tags_lose_no_text():
    page = "<p title='don't'>Text one</p><p>It's fine and long</p><p title=\"5\"\">Text > two</p><p class=\"a > b\">Last</p>"
    assert extract_text(page, None) == "Text one\n\nIt's fine and long\n\nText > two\n\nLast"


def test_deeply_nested_pages_are_read_whole():
    pages = [
        f"<body>{'<div>' * 5000}<p>{text} was told here at length.</p><p>{text} ends.</p>{'</div>' * 5000}</body>"
        for text in ("One story of a fox", "Another tale about some rivers")
    ]
    wrapper = induce_wrapper(pages)
    assert extract_text(pages[0], wrapper) == "One story of a fox was told here at length.\n\nOne story of a fox ends."


def test_headings_that_articles_share_stay():
    def page(*words):
        first, last = (" ".join(f"{word}{i}" for i in range(30)) for word in words)
        return (
            f"<body><div class='top'><h2>Daily News</h2></div><article><p>{first}</p><h2>Conclusion</h2><p>{last}</p>"
            "<h3>More stories</h3></article><div><h2>About us</h2></div></body>"
        ), f"{first}\n\nConclusion\n\n{last}"

    pages = [page("a", "b"), page("c", "d"), page("e", "f")]
    wrapper = induce_wrapper([html for html, _ in pages])
    assert [extract_text(html, wrapper) for html, _ in pages] == [text for _, text in pages]
