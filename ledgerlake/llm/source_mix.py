"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A target is reached with whole
documents: the whole part of ``target / size`` is taken of every document for
certain, and the rest is a Pareto sample. Each document draws a uniform number
from its id, its random odds are divided by its inclusion odds, and documents
with the smallest ratios are taken until the words of the source's target are
filled. The sample size is therefore fixed, not random.

The running sum over the ranking is found in two steps, so that no source has
to be sorted in one task: words are summed by slice of the ranking, and only
the slice in which the target is reached is ranked document by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table, stage, word_count

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_COPIES = 2
SLICE_DOCUMENTS = 2000


def uniform_draw(doc_id, seed: int) -> F.Column:
    """A repeatable number strictly between 0 and 1 drawn from the document id."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12).cast("double")
    return (bits + 0.5) / F.lit(float(2**52))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_ratio: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source, source_size, n_docs``. Sources
    in code-point order (null last) weigh ``weights``, repeating, and share
    ``budget_ratio`` times all words. A target stops at ``max_copies`` times its
    source; what exceeds it is shared again by weight.

    With sources sorted by limit over weight, the level reached by the sources
    that are not at their limit is the largest of the levels that follow from
    taking the first 0, 1, 2, ... sources as full.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_copies)
    left = F.sum("source_size").over(everything) * budget_ratio - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "n_docs", "target")
    )


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How far down the ranking each source is taken.

    Returns ``source, source_size, target, copies, odds, cut_ratio, cut_id``:
    every document is taken ``copies`` times, and once more if its odds ratio is
    below ``cut_ratio``, or equal to it with an id of at most ``cut_id``.
    """
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("copies", F.floor(expected)).withColumn("chance", expected - F.col("copies"))
    plan = plan.select(
        F.col("source").alias("plan_source"),
        "source_size",
        "target",
        "copies",
        F.when(F.col("chance") > 0, F.col("chance") / (1 - F.col("chance"))).alias("odds"),
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
        F.ceil(F.col("n_docs") / SLICE_DOCUMENTS).alias("slices"),
    )
    same_source = F.col("source").eqNullSafe(F.col("plan_source"))
    ranked = sized.join(plan.filter("odds > 0"), same_source).select(
        "plan_source", "doc_id", "size", "rest", _odds_ratio(F.col("draw"), F.col("odds")).alias("ratio"),
        # All documents of a source share its inclusion odds, so slices of the draw are slices of the ranking.
        F.floor(F.col("draw") * F.col("slices")).alias("slice"),
    )
    down = Window.partitionBy("plan_source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        ranked.groupBy("plan_source", "slice", "rest").agg(F.sum("size").alias("words"))
        .withColumn("words_before", F.coalesce(F.sum("words").over(down), F.lit(0)))
        .filter((F.col("words_before") < F.col("rest")) & (F.col("rest") <= F.col("words_before") + F.col("words")))
        .select(F.col("plan_source").alias("at_source"), F.col("slice").alias("at_slice"), "words_before")
    )
    at = F.col("plan_source").eqNullSafe(F.col("at_source")) & (F.col("slice") == F.col("at_slice"))
    within = Window.partitionBy("plan_source").orderBy("ratio", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.col("words_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    cuts = (
        ranked.join(reached, at)
        # The document that crosses the target is taken if that comes nearer to it.
        .withColumn("taken", filled + F.col("size") / 2 <= F.col("rest"))
        .groupBy("plan_source")
        .agg(
            F.max(F.when(F.col("taken"), F.struct("ratio", "doc_id"))).alias("last_taken"),
            F.min("ratio").alias("first_ratio"),
        )
        .select(
            F.col("plan_source").alias("cut_source"),
            F.coalesce("last_taken.ratio", "first_ratio").alias("cut_ratio"),
            F.col("last_taken.doc_id").alias("cut_id"),
        )
    )
    return plan.join(cuts, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").drop(
        "cut_source", "rest", "slices"
    )


def _odds_ratio(draw, odds) -> F.Column:
    return draw / (1 - draw) / odds


def _rank_id(doc_id) -> F.Column:
    """The document id for breaking ties; a null id ranks first."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_ratio: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Every document of ``docs`` with the number of copies that the mix takes.

    ``docs`` has ``doc_id, text, source``. Returns its columns plus
    ``mix_copies`` (long), ``mix_source_size`` (long) and ``mix_target`` (double);
    columns of these names in ``docs`` are replaced.

    Null texts have no words; a null source is a source of its own. Rows that
    repeat a document id are taken or left together. Documents without words are
    ranked like others, and a source without words is taken 0 times. Texts are
    never cut. An empty table gives an empty result.
    """
    docs = docs.drop("mix_copies", "mix_source_size", "mix_target")
    sized = stage(
        docs.select(
            _rank_id(F.col("doc_id")).alias("doc_id"),
            "source",
            word_count(F.col("text")).alias("size"),
            uniform_draw(F.col("doc_id"), seed).alias("draw"),
        ),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    cuts = stage(source_cuts(sized, source_targets(sizes, weights, budget_ratio, max_copies)), "mix-cuts")
    ratio = _odds_ratio(uniform_draw(docs["doc_id"], seed), cuts["odds"])
    again = (ratio < cuts["cut_ratio"]) | ((ratio == cuts["cut_ratio"]) & (_rank_id(docs["doc_id"]) <= cuts["cut_id"]))
    return docs.join(cuts, docs["source"].eqNullSafe(cuts["plan_source"])).select(
        *[docs[c] for c in docs.columns],
        (cuts["copies"] + F.coalesce(again.cast("long"), F.lit(0))).alias("mix_copies"),
        cuts["source_size"].alias("mix_source_size"),
        cuts["target"].alias("mix_target"),
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` repeated as often as the mix takes them, without the mix columns."""
    columns = [c for c in mixed.columns if c not in ("mix_copies", "mix_source_size", "mix_target")]
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("copy")
    return mixed.filter("mix_copies > 0").select(F.struct(*columns).alias("row"), copies).select("row.*")


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    mixed = mix_sources(read_corpus_table(spark, folder, "documents"))
    size = word_count(F.col("text"))
    return mixed.select(
        "doc_id",
        size.alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (size * F.col("mix_copies")).alias("taken"),
    )
