"""Chat formatting by quotation linking.

Messages quote what they answer in lines that begin with ``>``, once for each level.
Neighbouring quoted lines of a level are one passage, however they were wrapped. Its
windows of a few words are hashed and joined with those of the conversation's
messages: a window belongs to the first message that wrote it. The message that most
windows of the first level come from is the one answered, and what deeper levels
quote was answered by the message quoted one level above.
Quotes are then removed, and messages are ordered so that each thread stands
together and every reply follows what it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table, stage
from ledgerlake.operators.components import connected_components

WINDOW = 5
QUOTE = r"^[ \t]*>[> \t]*"


def quoted_lines(text) -> F.Column:
    """The lines of a text as an array of ``level, line``; level 0 is the message's own text."""

    def parse(line):
        marks = F.regexp_extract(line, QUOTE, 0)
        level = F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))
        return F.struct(level.alias("level"), F.regexp_replace(line, QUOTE, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def _passages(lines, level) -> F.Column:
    """The passages of a level, each as an array of words in small letters."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise(F.lit("\u001e"))), " ")
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\x{1e}]+", " ")
    words = F.transform(F.split(plain, "\u001e"), lambda passage: F.filter(F.split(passage, " "), lambda word: word != ""))
    return F.filter(words, lambda passage: F.size(passage) > 0)


def _windows(words, size) -> F.Column:
    """Hashes of all runs of ``size`` words."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))), lambda i: i + size - 1 <= F.size(words))
    return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, size), " ")))


def _own_text(lines) -> F.Column:
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.trim(F.array_join(own, "\n"), F.lit(" \t\n")), r"\n{3,}", "\n\n")


def format_conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, with the message each one answers.

    ``messages`` has ``conv_id, turn, role, text``. Returns ``conv_id, thread, turn,
    reply_to, role, text, formatted``; in the order of ``conv_id, thread, turn``
    threads stand together and replies follow what they answer. ``thread`` is the
    first turn of the thread. A message that quotes nothing known begins a thread, so
    a conversation without quotes keeps its order. ``formatted`` is the text under a
    header with the role.

    Null texts are empty messages, a null role is ``unknown``, and messages without
    conversation or turn answer nothing. Repeated messages are kept.
    """
    parsed = messages.select("conv_id", "turn", "role", quoted_lines(F.col("text")).alias("lines"))
    lines = parsed.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    quoting = lines.filter(F.exists("lines", lambda x: x["level"] > 0))
    levels = F.array_distinct(F.filter("lines.level", lambda level: level > 0))
    quoted = quoting.select("conv_id", F.col("turn").alias("reply"), "lines", F.explode(levels).alias("level"))
    quoted = quoted.select("conv_id", "reply", "level", F.explode(_passages(F.col("lines"), F.col("level"))).alias("words"))
    # A passage shorter than a window is looked up whole.
    size = F.least(F.size("words"), F.lit(WINDOW))
    quoted = stage(
        quoted.select("conv_id", "reply", "level", F.explode(_windows(F.col("words"), size)).alias("window")), "quoted-windows"
    )
    # Only windows that are quoted somewhere are counted, once for each conversation.
    own = lines.join(quoted.select("conv_id").distinct(), "conv_id", "left_semi")
    passages = _passages(F.col("lines"), F.lit(0))
    inside = F.flatten(F.transform(passages, lambda x: F.flatten(F.array(*[_windows(x, F.lit(n)) for n in range(1, WINDOW + 1)]))))
    whole = F.flatten(F.transform("lines", lambda x: F.transform(_passages(F.array(x), F.lit(0)), lambda y: F.xxhash64(F.array_join(y, " ")))))
    own = own.select("conv_id", "turn", whole.alias("whole"), F.explode(F.array_distinct(inside)).alias("window"))
    own = own.select("conv_id", "turn", "window", F.array_contains("whole", F.col("window")).alias("is_line"))
    own = own.join(quoted.select("conv_id", "window").distinct(), ["conv_id", "window"], "left_semi")
    first = own.groupBy("conv_id", "window").agg(
        F.min(F.when(F.col("is_line"), F.col("turn"))).alias("line_source"), F.min("turn").alias("any_source")
    )
    source = F.when(F.col("line_source") < F.col("reply"), F.col("line_source")).otherwise(F.col("any_source"))
    sources = quoted.join(first, ["conv_id", "window"]).withColumn("source", source).filter("source < reply")
    votes = sources.groupBy("conv_id", "reply", "level", "source").agg(F.count("*").alias("windows"))
    best = votes.groupBy("conv_id", "reply", "level").agg(F.max(F.struct("windows", "source"))["source"].alias("source"))
    chains = best.groupBy("conv_id", "reply").agg(F.array_sort(F.collect_list(F.struct("level", "source"))).alias("chain"))
    # What a message quotes itself counts before what others quote with it.
    links = chains.select(
        "conv_id",
        F.explode(
            F.transform(
                "chain",
                lambda x, i: F.struct(
                    F.when(i == 0, F.col("reply")).otherwise(F.get("chain.source", i - 1)).alias("reply"),
                    (i > 0).alias("told"),
                    x["source"].alias("source"),
                ),
            )
        ).alias("link"),
    ).select("conv_id", "link.*").filter("source < reply")
    answers = stage(
        links.groupBy("conv_id", "reply").agg(F.min(F.struct("told", "source"))["source"].alias("reply_to")), "replies"
    )
    threads = connected_components(
        answers.select(
            F.struct(F.col("conv_id"), F.col("reply").alias("turn")).alias("a"),
            F.struct(F.col("conv_id"), F.col("reply_to").alias("turn")).alias("b"),
        )
    )
    placed = threads.select(
        F.col("node.conv_id").alias("conv_id"), F.col("node.turn").alias("turn"), F.col("component.turn").alias("thread")
    ).join(answers.withColumnRenamed("reply", "turn"), ["conv_id", "turn"], "left")
    role = F.coalesce("role", F.lit("unknown"))
    return (
        parsed.withColumn("text", _own_text(F.col("lines")))
        .join(stage(placed, "threads"), ["conv_id", "turn"], "left")
        .select(
            "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", role.alias("role"), "text",
            F.concat(F.lit("<|"), role, F.lit("|>\n"), F.col("text")).alias("formatted"),
        )
    )


def conversation_report(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations without quotes, each message with its thread and the turn it answers."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))
