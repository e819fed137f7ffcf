"""Reading tables by name from a warehouse folder, with declared schemas.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Readers always pass
a schema, so Spark does no inference pass and the types are the table's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake import schemas as S

_DECLARED = {
    "api_responses": S.LANDED_RESPONSES,
    **{name: spec.schema for name, spec in S.RAW_TABLES.items()},
    "macro_series": T.StructType(
        [
            T.StructField("series", T.StringType()),
            T.StructField("interval", T.StringType()),
            T.StructField("obs_date", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("fetched_at", S.TS),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from warehouse folder ``base`` with its declared schema."""
    schema = schema or _DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_landed_responses(spark: SparkSession, base: str) -> DataFrame:
    """The landing table of provider responses, every row and value as stored."""
    return read_table(spark, base, "api_responses", S.LANDED_RESPONSES)


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` with the columns and types of its files, for checks of the stored schema."""
    return spark.read.parquet(table_path(base, name))
