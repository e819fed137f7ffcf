"""The production run: versions, catalog names, repeated runs and interrupted writes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.plans import models as M
from ledgerlake.plans import pipeline as P
from ledgerlake.sources import read_landed_responses, read_table
from ledgerlake.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 6, 1, 2, 0)


def _rows(df, but="_processed_at"):
    return sorted(map(repr, df.drop(but).collect()))


def test_refresh_fills_every_table_and_a_second_run_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "odd")
    wh = Warehouse(spark, base, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    responses, macro = read_landed_responses(spark, base), read_table(spark, base, "macro_series")
    fact = _rows(P.refresh_warehouse(wh, responses, macro, "first", T0))
    raw = {spec.name: wh.raw(spec.name, spec.schema) for spec in S.RAW_TABLES.values()}
    summary = M.annual_summaries(*raw.values())
    assert fact == _rows(M.fact_financial_metrics_annual(summary, M.economic_indicators(macro, T0), T0))
    later = spark.newSession()
    for spec in [*S.WAREHOUSE_TABLES, S.ANNUAL_SUMMARIES]:
        assert later.table(f"{spec.layer}.{spec.name}").count() > 0, spec.name
    counts = {name: df.count() for name, df in raw.items()}
    assert {name: later.table(f"raw_data.{name}").count() for name in raw} == counts
    assert _rows(P.refresh_warehouse(wh, responses, macro, "second", T0)) == fact
    assert {spec.name: wh.raw(spec.name, spec.schema).count() for spec in S.RAW_TABLES.values()} == counts


def test_failed_write_leaves_the_published_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, root)
    good = spark.createDataFrame([("A", 2024, None, None, 1.0, None)], S.ANNUAL_SUMMARIES.schema)
    wh.publish(S.ANNUAL_SUMMARIES, good)
    broken = good.unionAll(good).withColumn(
        "avg_total_assets", F.when(F.rand() < 2, F.raise_error(F.lit("disk full")).cast("double"))
    )
    with pytest.raises(Exception, match="disk full"):
        wh.publish(S.ANNUAL_SUMMARIES, broken)
    assert spark.newSession().table("analytics.annual_summaries").count() == 1


def test_column_checks_see_the_stored_columns(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("A",)], "symbol string").write.parquet(f"{root}/company_overview.parquet")
    stored = Warehouse(spark, root, root).as_stored("company_overview", S.COMPANY_OVERVIEW.schema)
    assert stored.columns == ["symbol"]
