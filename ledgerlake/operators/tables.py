"""Generic table operators: column names, schema conformance, keyed de-duplication, key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import clean_name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name (spaces to '_', no '.', lower case, '_' before a digit).

    Raises when two columns clean to the same name, since the result would be ambiguous.
    """
    names = [clean_name(c) for c in df.columns]
    if len(set(names)) < len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"columns collide after cleaning: {dupes}")
    return df.toDF(*names)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order, cast to its types; absent columns are null, others dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[str], keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) row in the given total order.

    Uses a partial ``min_by``/``max_by`` aggregate over the whole row, so a key
    holding a large share of the rows is reduced map-side rather than sorted
    in one task.  ``order_by`` should make the order total; ties otherwise
    resolve arbitrarily.
    """
    values = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    order = F.struct(*[F.col(f"`{c}`") for c in order_by])
    pick = F.min_by(row, order) if keep == "first" else F.max_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def lookup_key(
    df: DataFrame, parent: DataFrame, on: str, id_col: str, parent_on: str | None = None, drop_orphans: bool = False
) -> DataFrame:
    """Attach the parent's ``id_col`` by natural key; keep orphans with a null id unless ``drop_orphans``.

    The parent must have one row per key; the join is a plain equi-join, so
    Spark broadcasts a small parent and shuffles a large one.
    """
    right = parent.select(F.col(parent_on or on).alias(on), F.col(id_col))
    return df.join(right, on, "inner" if drop_orphans else "left")


def materialize_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
