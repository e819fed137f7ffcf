"""Creating the warehouse tables keeps existing non-raw tables and registers them."""

import tempfile

from ledgerlake import schemas as S
from ledgerlake.plans import pipeline as P
from ledgerlake.sources.warehouse import Warehouse


def test_create_reporting_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, root)
    first = {r.table_name: r.existed for r in P.create_reporting_tables(wh).collect()}
    assert len(first) == 12 and not any(first.values())
    spark.createDataFrame([("a", "t", None, "{}", None, None)], S.DATA_QUARANTINE.schema).write.mode("append").parquet(
        wh.derived_path("data_quality/data_quarantine")
    )
    second = {r.table_name: r.existed for r in P.create_reporting_tables(wh).collect()}
    assert all(second.values())
    assert spark.table("data_quality.data_quarantine").count() == 1
    assert spark.table("raw_data.income_statement").count() == 0
    assert spark.table("analytics.dim_date").schema == S.DIM_DATE.schema
