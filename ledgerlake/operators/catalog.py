"""Describing tables column by column."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import is_blank


def describe_columns(df: DataFrame, table_name: str, leave_out: Collection[str] = ()) -> DataFrame:
    """Type, fill and distinct values of every column of a table, but those in ``leave_out``.

    The table is read once. Each row becomes one narrow cell per column, and equal cells
    are counted before they are shuffled, so exact distinct counts of all columns take neither
    a pass each nor copies of whole rows. ``n_blank`` and ``max_length`` are null for columns
    other than text, and ``n_distinct`` is null for floating-point columns.
    """
    fields = [f for f in df.schema.fields if f.name not in leave_out]
    inexact = (T.DoubleType, T.FloatType)

    def cell(place: int, field: T.StructField):
        value = F.col(f"`{field.name}`")
        text = F.when(value.isNotNull(), F.lit("")) if isinstance(field.dataType, inexact) else value.cast("string")
        return F.struct(F.lit(place).alias("place"), text.alias("value"))

    cells = df.select(F.inline(F.array(*[cell(i, f) for i, f in enumerate(fields)])))
    values = cells.groupBy("place", "value").agg(F.count("*").alias("n"))
    found = values.groupBy("place").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
        F.sum(F.when(is_blank(F.col("value")), F.col("n"))).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    columns = df.sparkSession.createDataFrame(
        [
            (table_name, i, f.name, f.dataType.simpleString(), isinstance(f.dataType, T.StringType), isinstance(f.dataType, inexact))
            for i, f in enumerate(fields)
        ],
        "table_name string, place int, column_name string, data_type string, is_text boolean, is_inexact boolean",
    )

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long")

    return columns.join(found, "place", "left").select(
        "table_name", "column_name", "data_type",
        count("n_rows").alias("n_rows"),
        count("n_nulls").alias("n_nulls"),
        F.when(F.col("is_text"), count("n_blank")).alias("n_blank"),
        F.when(~F.col("is_inexact"), count("n_distinct")).alias("n_distinct"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )
