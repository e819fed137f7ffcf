"""Versions of quarterly reports, from every fetch of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_versions(reports: DataFrame, keys: list[str], values: list[str], at: str, ties: list) -> DataFrame:
    """Every version of a report with its time of validity: ``keys, version, valid_from, valid_to, values``.

    ``reports`` has a row for each time ``at`` which a report was fetched. Of reports with one
    time, the greatest by ``ties`` counts. A report starts a new version when any of its
    values differs from the report before it, nulls being equal to each other. Keys and times
    are never null.

    A report that is fetched very often is not sorted as a whole: its fetches are compared day
    by day, and only one row a day, the last report or the number of new versions, is carried on
    to the following days.
    """
    fetched = reports.groupBy(*keys, F.col(at).alias("_at")).agg(
        F.max_by(F.struct(*values), F.struct(*ties)).alias("_now")
    ).withColumn("_day", F.to_date("_at"))
    day = [*keys, "_day"]
    in_day = Window.partitionBy(*day).orderBy("_at")
    over_days = Window.partitionBy(*keys).orderBy("_day")

    # A null struct stands for no report, unlike one whose values are all null.
    lasts = fetched.groupBy(*day).agg(F.max_by(F.struct("_now"), "_at").alias("_last"))
    carried = lasts.select(*day, F.lag("_last").over(over_days).alias("_carried"))
    compared = fetched.withColumn("_before", F.lag(F.struct("_now")).over(in_day)).join(carried, day)
    before = F.coalesce("_before", "_carried")
    starts = compared.filter(before.isNull() | ~before["_now"].eqNullSafe(F.col("_now"))).select(*day, "_at", "_now")

    per_day = starts.groupBy(*day).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = over_days.rowsBetween(Window.unboundedPreceding, -1)
    placed = per_day.select(
        *day,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_versions_before"),
        F.lead("_first").over(over_days).alias("_next_day_start"),
    )
    numbered = starts.withColumn("_place", F.row_number().over(in_day)).withColumn("_next", F.lead("_at").over(in_day))
    return numbered.join(placed, day).select(
        *keys,
        (F.col("_versions_before") + F.col("_place")).cast("int").alias("version"),
        F.col("_at").alias("valid_from"),
        F.coalesce("_next", "_next_day_start").alias("valid_to"),
        *[F.col("_now")[v].alias(v) for v in values],
    )
