"""The reporting run: load the raw tables, validate, stage, validate again, summarize.

Each step writes its table into the warehouse and the next step reads what
was written, so a step never recomputes an earlier one's lineage and a
failed run can be resumed.  A failed suite is logged and reported; the run
continues unless ``stop_on_failure`` is set.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import stable_id, strict_date, timestamp_ntz_literal
from ledgerlake.operators import quality as Q
from ledgerlake.operators.catalog import describe_columns
from ledgerlake.operators.screening import parse_responses
from ledgerlake.plans import loads as L
from ledgerlake.plans import models as M
from ledgerlake.sources.warehouse import Warehouse, catalog_name, path_exists

log = logging.getLogger(__name__)

STAGED_VIEW = "stg_companies"
# The tables that report users find in the data catalog.
CATALOG_TABLES = (
    *S.RAW_TABLES.values(), S.CURATED_COMPANIES, S.FINANCIAL_REPORTS_ANNUAL, S.ECONOMIC_INDICATORS,
    S.DIM_COMPANIES, S.DIM_DATE, S.FACT_FINANCIAL_METRICS_ANNUAL, S.ANNUAL_SUMMARIES,
)


def publish_annual_summaries(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Replace the annual summary table in full, stored ordered by company and year."""
    in_order = summary.orderBy("company_symbol", "fiscal_year")
    return warehouse.publish(S.ANNUAL_SUMMARIES, in_order).orderBy("company_symbol", "fiscal_year")


def rebuild_annual_summaries(warehouse: Warehouse) -> DataFrame:
    """Sum the annual summary anew from all rows of the raw tables and publish it."""
    tables = [warehouse.raw(spec.name, spec.schema) for spec in S.RAW_TABLES.values()]
    return publish_annual_summaries(warehouse, M.annual_summaries(*tables))


def update_annual_summaries(warehouse: Warehouse, run_id: str) -> None:
    """Bring the published annual summary up to date with the rows that a load run added.

    The summary must have been up to date before that run. Only company-years that the new
    rows touch are summed again; all others are taken from the published table.
    """
    touched = _touched_years(warehouse, run_id)
    if touched.isEmpty():
        return
    summed = _summary_of_years(warehouse, touched)
    published = warehouse.spark.table(f"{S.ANNUAL_SUMMARIES.layer}.{S.ANNUAL_SUMMARIES.name}").select(*summed.columns)
    years = touched.select(F.col("symbol").alias("company_symbol"), F.col("_year").alias("fiscal_year"))
    untouched = published.join(years, ["company_symbol", "fiscal_year"], "left_anti")
    publish_annual_summaries(warehouse, untouched.unionByName(summed))


def publish_curated_companies(
    warehouse: Warehouse, staged: DataFrame, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """Write the curated company master; staged rows over its length limits go to quarantine."""
    accepted, rejected = M.curated_companies(staged, run_time)
    content = F.to_json(F.struct(*[F.col(c) for c in staged.columns]), {"ignoreNullFields": "false"})
    quarantined = rejected.select(
        stable_id(run_id, F.lit(S.CURATED_COMPANIES.name), F.col("symbol")).alias("quarantine_id"),
        F.lit(S.CURATED_COMPANIES.name).alias("table_name"),
        F.coalesce(F.col("symbol"), F.lit("")).alias("record_id"),
        content.alias("data_content"),
        F.lit("text_too_long").alias("reason"),
        timestamp_ntz_literal(run_time).alias("quarantine_time"),
    ).withColumn("table", F.col("table_name"))
    warehouse.append_run(L.QUARANTINE, quarantined, f"curated-{run_id}", partition_cols=("table",))
    return warehouse.publish(S.CURATED_COMPANIES, accepted)


def create_reporting_tables(warehouse: Warehouse, register: bool = True) -> DataFrame:
    """Create the four layers and their twelve tables with fixed schemas.

    Each table is a Parquet folder under ``<write_root>/<layer>/<table>``.
    Raw tables are recreated empty; a curated, analytics or data-quality
    table that already exists is kept.  With ``register`` each layer becomes
    a database and each table an external table of the session catalog.
    Returns one row per table.
    """
    spark = warehouse.spark
    rows = []
    if register:
        for layer in sorted({spec.layer for spec in S.WAREHOUSE_TABLES}):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{warehouse.derived_path(layer)}'")
    for spec in S.WAREHOUSE_TABLES:
        path = warehouse.derived_path(f"{spec.layer}/{spec.name}")
        existed = path_exists(spark, path, spec.schema)
        raw = spec.layer == "raw_data"
        if raw or not existed:
            spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(path)
        if register:
            name = f"{spec.layer}.{spec.name}"
            catalog_name(spark, spec, "EXTERNAL")
            if raw:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
            if not spark.catalog.tableExists(name):
                spark.catalog.createTable(name, path=path, source="parquet", schema=spec.schema)
            else:
                spark.catalog.refreshTable(name)
        rows.append((spec.layer, spec.name, ",".join(spec.key), len(spec.schema.fields), existed))
    return spark.createDataFrame(
        rows, "layer string, table_name string, key string, n_columns int, existed boolean"
    )


def run_named_suite(df: DataFrame, suite: str) -> DataFrame:
    """Run one of the named suites over a table."""
    return Q.run_checks(df, Q.SUITES[suite](), suite)


def record_validation_results(
    warehouse: Warehouse, results: DataFrame, batch_id: str | None, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """Append one validation-log row per suite in ``results`` and return the rows written."""
    rows = Q.validation_log_rows(results, batch_id, run_id, run_time)
    warehouse.append_run(S.VALIDATION_RESULTS.name, rows, run_id)
    return warehouse.run_rows(S.VALIDATION_RESULTS.name, S.VALIDATION_RESULTS.schema, run_id)


@dataclass
class RefreshResult:
    summary: DataFrame
    validation: DataFrame
    suites_passed: bool


def load_raw_tables(
    warehouse: Warehouse,
    responses: DataFrame,
    run_id: str,
    run_time: _dt.datetime,
    by_landing: bool = False,
    companies: DataFrame | None = None,
) -> list[L.KeyedLoad]:
    """Run the four raw loads side by side: each writes partitions of its own, and small steps overlap.

    With ``companies`` (one column ``symbol``) only documents of these are loaded.
    """
    loads = L.all_loads(warehouse, responses, run_id, run_time, by_landing, companies)
    with ThreadPoolExecutor(len(loads)) as pool:
        for running in [pool.submit(inheritable_thread_target(warehouse.spark)(load.run)) for load in loads]:
            running.result()
    return loads


def full_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    run_id: str,
    run_time: _dt.datetime,
    batch_id: str | None = None,
    stop_on_failure: bool = False,
) -> RefreshResult:
    """One application run: four keyed loads, raw suites, staging, staged suite, summary."""
    load_raw_tables(warehouse, responses, run_id, run_time)

    def raw(spec: S.TableSpec) -> DataFrame:
        return warehouse.raw(spec.name, spec.schema)

    def checked(spec: S.TableSpec, suite: str) -> DataFrame:
        return run_named_suite(warehouse.as_stored(spec.name, spec.schema), suite)

    companies = raw(S.COMPANY_OVERVIEW)
    results = checked(S.COMPANY_OVERVIEW, "company_overview_suite").unionByName(
        checked(S.INCOME_STATEMENT, "income_statement_suite")
    )
    failed: list[str] = []

    def record(results: DataFrame, step: str) -> DataFrame:
        logged = record_validation_results(warehouse, results, batch_id, f"{run_id}-{step}", run_time)
        names = [r[0] for r in logged.filter(~F.col("success")).select("expectation_suite_name").collect()]
        if names:
            log.warning("data-quality suites failed: %s", ", ".join(sorted(names)))
            if stop_on_failure:
                raise RuntimeError(f"data-quality suites failed: {names}")
        failed.extend(names)
        return logged

    # The raw tables are checked, and the result logged, before anything is staged.
    logged = record(results, "raw")
    M.stage_companies(companies).createOrReplaceTempView(STAGED_VIEW)
    staged = run_named_suite(warehouse.spark.table(STAGED_VIEW), "staged_company_suite")
    logged = logged.unionByName(record(staged, "staged"))
    summary = M.annual_summaries(companies, raw(S.INCOME_STATEMENT), raw(S.BALANCE_SHEET), raw(S.CASH_FLOW))
    return RefreshResult(publish_annual_summaries(warehouse, summary), logged, not failed)


def load_history(
    warehouse: Warehouse, responses: DataFrame, run_id: str, run_time: _dt.datetime, periods: int = 3
) -> None:
    """Load a long history of responses in several runs, the oldest fetches first, as daily runs would have.

    The runs hold about equally many responses. As a key's first fetch wins, the raw tables
    get the same rows as from one run. Responses without a fetch time come first.
    """
    shares = [i / periods for i in range(1, periods)]
    cuts = responses.agg(F.percentile_approx("fetched_at", shares)).first()[0] or []
    # How many cuts a response was fetched after: 0 for the first period.
    period = sum((F.coalesce(F.col("fetched_at") > timestamp_ntz_literal(c), F.lit(False)).cast("int") for c in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        load_raw_tables(warehouse, responses.filter(period == i), f"{run_id}-{i}", run_time)


def compact_raw_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Merge the small partitions that loads have left in the raw tables; returns the merged runs by table.

    Readers are not disturbed, and the next refresh moves the published names to the merged files.
    """
    return {spec.name: warehouse.compact(spec) for spec in S.RAW_TABLES.values()}


def annual_figure_lineage(
    warehouse: Warehouse, responses: DataFrame, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """Refresh the annual summary and trace its figures to quarters, responses and ingestion runs."""
    summary = full_refresh(warehouse, responses, run_id, run_time).summary
    tables = {name: warehouse.raw(name, S.RAW_TABLES[name].load_schema) for name in M.SUMMARY_MEASURES}
    return M.annual_figure_lineage(summary, tables)


def most_loaded_batch(warehouse: Warehouse) -> str | None:
    """The ingestion run behind the most rows that loads have appended; of several the first by name."""
    rows = None
    for spec in S.RAW_TABLES.values():
        batches = warehouse.raw(spec.name, spec.load_schema).select("batch_id").filter("batch_id IS NOT NULL")
        rows = batches if rows is None else rows.unionByName(batches)
    top = rows.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").first()
    return top and top[0]


def withdraw_ingestion_run(
    warehouse: Warehouse, responses: DataFrame, batch_id: str, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """Take a faulty ingestion run out of the raw tables and let other runs' reports take its place.

    ``responses`` are those loaded before. They are loaded again without the withdrawn run, which
    adds rows only for keys that it held, so documents of companies that lost no row are left out.
    Then the annual summary is rebuilt. Until then the replaced rows are missing. Returns one
    row per row taken out, with the response behind the row that replaced it, if any. A second
    withdrawal takes nothing out; it completes one that stopped half-way.
    """
    tables = S.RAW_TABLES.values()
    # Read before the withdrawal, so these still see the run's rows after it.
    taken = [warehouse.raw(spec.name, spec.load_schema).filter(F.col("batch_id") == batch_id) for spec in tables]
    warehouse.withdraw(batch_id)
    load_raw_tables(warehouse, responses, run_id, run_time, companies=warehouse.companies_of(batch_id))
    rebuild_annual_summaries(warehouse)
    changes = None
    for spec, old in zip(tables, taken):
        keys = list(spec.key)
        new = warehouse.run_rows(spec.name, spec.load_schema, run_id)
        new = new.select(*keys, F.lit(True).alias("_new"), F.col("response_id").alias("replacement_response_id"))
        period = F.col("fiscaldateending") if "fiscaldateending" in keys else F.lit(None).cast("string")
        rows = old.select(*keys, "response_id").join(new, keys, "left").select(
            F.lit(spec.name).alias("table_name"), "symbol", period.alias("fiscaldateending"),
            F.when(F.col("_new"), "replaced").otherwise("removed").alias("change"), "response_id", "replacement_response_id",
        )
        changes = rows if changes is None else changes.unionByName(rows)
    return changes


def refresh_warehouse(
    warehouse: Warehouse,
    responses: DataFrame,
    macro: DataFrame,
    run_id: str,
    run_time: _dt.datetime,
    batch_id: str | None = None,
) -> DataFrame:
    """The whole production run: a full refresh, then every curated and star-schema table.

    Each table is written as a new version before its catalog name moves to it, so
    readers see the old table or the new one, and a run that stops half-way leaves the
    names it didn't reach on the versions before. Returns the annual fact table, read by name.
    """
    summary = full_refresh(warehouse, responses, run_id, run_time, batch_id).summary
    staged = warehouse.spark.table(STAGED_VIEW)
    curated = publish_curated_companies(warehouse, staged, run_id, run_time)
    indicators = warehouse.publish(S.ECONOMIC_INDICATORS, M.economic_indicators(macro, run_time))
    parsed = parse_responses(responses.filter(F.col("endpoint").isin(*S.STATEMENT_ENDPOINTS)), annual=True)
    warehouse.publish(S.FINANCIAL_REPORTS_ANNUAL, M.financial_reports_annual(parsed, run_time))
    statements = [
        warehouse.raw(spec.name, spec.schema) for spec in (S.INCOME_STATEMENT, S.BALANCE_SHEET, S.CASH_FLOW)
    ]
    warehouse.publish(S.DIM_COMPANIES, M.dim_companies(curated, run_time))
    warehouse.publish(S.DIM_DATE, M.dim_date(statements, run_time))
    for spec in (*S.RAW_TABLES.values(), S.VALIDATION_RESULTS, S.DATA_QUARANTINE):
        warehouse.publish_appended(spec)
    return warehouse.publish(
        S.FACT_FINANCIAL_METRICS_ANNUAL, M.fact_financial_metrics_annual(summary, indicators, run_time)
    )


def replay_quarantined_reports(
    warehouse: Warehouse, responses: DataFrame, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """Run the statement loads, then load the reports they rejected for a misspelt period only.

    Returns the measures recovered: ``table_name, symbol, fiscaldateending, reportedcurrency,
    metric_name, metric_value``.
    """
    keys = ["symbol", "fiscaldateending", "reportedcurrency"]
    recovered = None
    for endpoint in S.STATEMENT_ENDPOINTS:
        load = L.statement_load(warehouse, responses, endpoint, run_id, run_time)
        load.run()
        rows = load.replay(f"{run_id}-replay")
        measures = [c for c in rows.columns if c not in (*keys, "_load_timestamp")]
        long = rows.unpivot(keys, measures, "metric_name", "metric_value").filter("metric_value IS NOT NULL")
        long = long.select(F.lit(load.spec.name).alias("table_name"), "*")
        recovered = long if recovered is None else recovered.unionByName(long)
    return recovered


def _touched_years(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The company-years (``symbol, _year``) whose figures a load run may have changed.

    Those of its statement rows, and all years of companies whose profile is new.
    """

    def year(df: DataFrame) -> DataFrame:
        return df.select("symbol", F.year(strict_date(F.col("fiscaldateending"))).alias("_year"))

    new = {spec.name: warehouse.run_rows(spec.name, spec.schema, run_id) for spec in S.RAW_TABLES.values()}
    companies, *statements = S.RAW_TABLES.values()
    income = warehouse.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema)
    touched = year(income.join(new[companies.name].select("symbol"), "symbol", "left_semi"))
    for spec in statements:
        touched = touched.unionByName(year(new[spec.name]))
    return touched.distinct().checkpoint()


def _summary_of_years(warehouse: Warehouse, years: DataFrame, exclude_run: str | None = None) -> DataFrame:
    """The annual summary of some company-years (``symbol, _year``), summed from the raw tables."""
    companies, *statements = [warehouse.raw(spec.name, spec.schema, exclude_run) for spec in S.RAW_TABLES.values()]
    wanted = [
        df.withColumn("_year", F.year(strict_date(F.col("fiscaldateending")))).join(years, ["symbol", "_year"], "left_semi")
        for df in statements
    ]
    return M.annual_summaries(companies, *wanted)


def annual_summary_changes(
    warehouse: Warehouse, responses: DataFrame, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """Load the responses and report which annual figures this adds or changes.

    Only company-years that new rows touch are summed again, before and after.
    """
    load_raw_tables(warehouse, responses, run_id, run_time)
    touched = _touched_years(warehouse, run_id)
    return M.summary_changes(_summary_of_years(warehouse, touched, run_id), _summary_of_years(warehouse, touched))


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Every published raw, curated and star-schema table column by column, but for load and processing times."""
    described = None
    for spec in CATALOG_TABLES:
        table = warehouse.spark.table(f"{spec.layer}.{spec.name}")
        columns = describe_columns(table, spec.name, ("_load_timestamp", "_loaded_at", "_processed_at"))
        described = columns if described is None else described.unionByName(columns)
    return described
