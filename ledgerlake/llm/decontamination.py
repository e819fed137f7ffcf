"""Benchmark decontamination by template canonicalisation.

Numbers, names and units of a text are replaced by typed placeholders. What is
left is a template that a question keeps when only its values are changed. The
windows of ``WINDOW`` template words of all documents are hash-joined with those
of the benchmark. Where enough of an item's windows follow each other in a
document as they do in the item, give or take a few words put in or left out, the
values in the slots of these windows are compared: every value of the item must
have been replaced by one value throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table, stage

# With windows of four words, an item of eleven keeps half of them when a word in its middle changes.
WINDOW = 4
MIN_WORDS = 8
COVERAGE = 0.5
# So many words may be put in or left out at one place of an item.
MAX_SHIFT = 4
BROADCAST_WINDOWS = 1_000_000

# Private-use characters that mark a word as a name, a number, a unit or a capitalised word that may be a name.
NAME, NUMBER, UNIT, CAPITAL = "\ue001", "\ue002", "\ue003", "\ue004"
UNITS = (
    "km|kilomet(?:er|re)s?|met(?:er|re)s?|cm|centimet(?:er|re)s?|mm|miles?|feet|foot|inch(?:es)?|yards?|"
    "kg|kilograms?|grams?|mg|tons?|tonnes?|pounds?|lbs?|ounces?|lit(?:er|re)s?|ml|gallons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|dollars?|cents?|euros?|degrees?"
)
# A capitalised word inside a sentence is a name: a small letter or a comma and a space stand before it.
# At the start of a sentence it may be one, so it gets the same placeholder in templates.
_SLOTS = (
    (r"\p{Lu}(?<=[\p{Ll},;] .)\p{Ll}[\p{L}'’-]*", NAME),
    (rf"(?<![\p{{L}}\p{{N}}{NAME}])\p{{Lu}}\p{{Ll}}[\p{{L}}'’-]*", CAPITAL),
    (r"\d(?:[\d.,:/]*\d)?", NUMBER),
    (rf"(?<![\p{{L}}\p{{N}}])(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT),
)
_MARKS = rf"[^\p{{L}}\p{{N}}\s{NAME}{NUMBER}{UNIT}{CAPITAL}]+"
# Names of several words are one slot. Templates take them in one pass.
# Its repetitions are possessive, as Java would otherwise recurse once for each name in a row.
_ANY_NAME = r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}[\p{L}'’-]*+(?: ++\p{Lu}\p{Ll}[\p{L}'’-]*+)*+"
_LONG_NAME = rf"([{NAME}{CAPITAL}][\p{{L}}'’-]*) +(?=[{NAME}{CAPITAL}])"


def template_words(text, values: bool = False) -> F.Column:
    """The words of a text in small letters without punctuation, with placeholders in its slots.

    With ``values``, the placeholder is followed by what stood in the slot. Both
    forms have the same number of words.
    """
    text = F.coalesce(text, F.lit(""))
    for pattern, placeholder in _SLOTS if values else ((_ANY_NAME, NAME), *_SLOTS[2:]):
        text = F.regexp_replace(text, pattern, placeholder + "$0" if values else placeholder)
    if values:
        text = F.regexp_replace(text, _LONG_NAME, "$1")
    words = F.split(F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _MARKS, "")), r"\s+", " ")), " ")
    return F.filter(words, lambda word: word != "") if values else words


def _window_hashes(words) -> F.Column:
    """A hash of every run of ``WINDOW`` words; a shorter text has one, of all its words."""

    def windows(codes):
        starts = F.sequence(F.lit(0), F.size(codes) - WINDOW)
        return F.when(
            F.size(codes) >= WINDOW, F.transform(starts, lambda i: F.xxhash64(*[codes[i + k] for k in range(WINDOW)]))
        ).otherwise(F.array(F.xxhash64(codes)))

    # Passing the codes through an array of one makes them a variable, computed once.
    return F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), windows)[0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Benchmark items that occur in documents, verbatim or with other values.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Returns a
    row for each occurrence: ``doc_id, item_id, first_word`` (the place in the
    document's words where the item would begin), ``coverage`` (the share of the
    item's windows found there), ``changed_values`` and ``row_key``, a hash of
    the document's id and text.

    Null and empty texts match nothing. Items shorter than ``MIN_WORDS`` words are only
    found whole and with their own values, and those shorter than ``WINDOW`` words only as
    a whole document. Rows with equal id and text count as one document. Texts of any
    length are searched whole.
    """
    row_key = F.xxhash64("doc_id", "text")
    items = benchmark.select("item_id", template_words(F.col("text"), values=True).alias("item_words"), "text")
    # A capitalised word is compared only if the item has it as a name.
    items = items.withColumn(
        "item_words",
        F.transform(
            "item_words",
            lambda word: F.when(
                word.startswith(CAPITAL) & F.array_contains("item_words", F.translate(word, CAPITAL, NAME)),
                F.translate(word, CAPITAL, NAME),
            ).otherwise(word),
        ),
    )
    items = stage(
        items.filter(F.size("item_words") > 0).dropDuplicates(["item_id", "item_words"]), "benchmark-items"
    )
    windows = stage(
        items.select(
            "item_id",
            F.xxhash64("item_words").alias("item_key"),
            F.greatest(F.size("item_words") - WINDOW + 1, F.lit(1)).alias("n_windows"),
            F.posexplode(_window_hashes(template_words(F.col("text")))).alias("item_at", "window"),
        ),
        "benchmark-windows",
    )
    found = docs.select(
        "doc_id",
        row_key.alias("row_key"),
        F.posexplode_outer(_window_hashes(template_words(F.col("text")))).alias("doc_at", "window"),
    )
    # A benchmark beyond this size is joined by a shuffle of the windows.
    small = windows.count() <= BROADCAST_WINDOWS
    hits = found.join(F.broadcast(windows) if small else windows, "window")
    item = ["row_key", "item_id", "item_key", "n_windows"]
    runs = hits.groupBy(*item, (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("item_at"))
    is_short = F.col("n_windows") <= MIN_WORDS - WINDOW
    by_shift = Window.partitionBy(*item).orderBy("shift")
    runs = runs.withColumn("far", (F.col("shift") - F.lag("shift").over(by_shift) > MAX_SHIFT).cast("int"))
    runs = runs.withColumn("place", F.coalesce(F.sum("far").over(by_shift), F.lit(0)))
    # The item begins where most of its windows say.
    places = stage(
        runs.groupBy(*item, "place")
        .agg(
            F.collect_list(F.struct("shift", "item_at")).alias("runs"),
            F.max(F.struct(F.size("item_at"), -F.col("shift")))["col2"].alias("first_word"),
        )
        .withColumn("first_word", -F.col("first_word"))
        .withColumn("n_found", F.size(F.array_distinct(F.flatten("runs.item_at"))))
        .filter(F.col("n_found") >= F.col("n_windows") * F.when(is_short, 1).otherwise(coverage))
        .drop("place"),
        "benchmark-places",
    )
    wanted = places.join(items.withColumn("item_key", F.xxhash64("item_words")).drop("text"), ["item_id", "item_key"])
    texts = docs.select("doc_id", "text", row_key.alias("row_key"))
    texts = texts.join(places.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
    doc_words = texts.select("row_key", "doc_id", template_words(F.col("text"), values=True).alias("doc_words"))

    def slots(run):
        # The outer words of a window may belong to other text that goes on with a value, too.
        places = F.array_distinct(F.flatten(F.transform(run["item_at"], lambda at: F.sequence(at + 1, at + WINDOW - 2))))
        return F.transform(
            places,
            lambda i: F.struct(F.get("item_words", i).alias("old"), F.translate(F.get("doc_words", i + run["shift"]), CAPITAL, NAME).alias("new")),
        )

    # A few windows at another shift may be there by chance.
    long_runs = F.filter("runs", lambda run: (run["shift"] == F.col("first_word")) | (F.size(run["item_at"]) >= WINDOW))
    pairs = F.array_distinct(
        F.filter(
            F.flatten(F.transform(long_runs, slots)),
            lambda pair: pair["old"].substr(1, 1).isin(NAME, NUMBER, UNIT) & pair["new"].isNotNull(),
        )
    )
    compared = wanted.join(doc_words, "row_key").withColumn("pairs", pairs)
    changed = F.size(F.filter("pairs", lambda pair: pair["old"] != pair["new"]))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.old"))
    return compared.filter(consistent & (~is_short | (changed == 0))).select(
        "doc_id",
        "item_id",
        "first_word",
        (F.col("n_found") / F.col("n_windows")).alias("coverage"),
        changed.alias("changed_values"),
        "row_key",
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with the columns as they are."""
    leaks = stage(find_leaks(docs, benchmark).select(F.col("row_key").alias("_leak_key")).distinct(), "leaking-rows")
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["_leak_key"], "left_anti")


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, first_word, coverage, changed_values``."""
    leaks = find_leaks(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
    return leaks.drop("row_key")
