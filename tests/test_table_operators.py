"""Generic table operators on small rows built by the test."""

import pytest
from pyspark.sql import types as T

from ledgerlake.operators import tables


def test_sanitize_columns_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`52WeekHigh` int, EBITDA int, `52 Week.High` int")
    once = tables.sanitize_columns(df)
    assert once.columns == ["_52weekhigh", "ebitda", "_52_weekhigh"]
    assert tables.sanitize_columns(once).columns == once.columns


def test_sanitize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "EPS int, eps int")
    with pytest.raises(ValueError):
        tables.sanitize_columns(df)


def test_conform_schema(spark):
    df = spark.createDataFrame([("10", "x")], "totalrevenue string, unknown string")
    schema = T.StructType([T.StructField("netincome", T.LongType()), T.StructField("totalrevenue", T.LongType())])
    row = tables.conform_schema(df, schema).first()
    assert row.asDict() == {"netincome": None, "totalrevenue": 10}


def test_dedupe_by_key_follows_the_order(spark):
    rows = [("A", 1, "old"), ("A", 3, "new"), ("A", 2, "mid"), ("B", 1, "only"), ("A", 3, "new")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    first = {r.k: r.v for r in tables.dedupe_by_key(df, ["k"], ["t"]).collect()}
    last = {r.k: r.v for r in tables.dedupe_by_key(df, ["k"], ["t"], keep="last").collect()}
    assert first == {"A": "old", "B": "only"} and last == {"A": "new", "B": "only"}


def test_lookup_key(spark):
    child = spark.createDataFrame([("A", 1), ("Z", 2)], "symbol string, q int")
    parent = spark.createDataFrame([("A", "id-a")], "symbol string, cik string")
    kept = {r.symbol: r.cik for r in tables.lookup_key(child, parent, "symbol", "cik").collect()}
    assert kept == {"A": "id-a", "Z": None}
    assert tables.lookup_key(child, parent, "symbol", "cik", drop_orphans=True).count() == 1
