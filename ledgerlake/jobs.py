"""Runnable jobs: each takes a Spark session and a warehouse folder.

The folder holds the landed responses and the raw tables as
``<table>.parquet``.  Each job reads what it needs with declared schemas and
returns its result as a DataFrame.  Jobs that maintain a table write it into
a fresh folder under the shared work folder (``spark.checkpoint.dir``) and
return what they wrote; see :class:`ledgerlake.sources.warehouse.Warehouse`
for the layout used when the warehouse itself is the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import json_path_or_default, stable_id, strict_date
from ledgerlake.operators import documents as D
from ledgerlake.operators import identity as ID
from ledgerlake.operators import repair as R
from ledgerlake.operators import reports as RP
from ledgerlake.operators import screening as SC
from ledgerlake.operators import tables as T
from ledgerlake.operators.history import report_versions
from ledgerlake.plans import loads as L
from ledgerlake.plans import models as M
from ledgerlake.plans import pipeline as P
from ledgerlake.sources import read_landed_responses, read_table
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming import loads as ST


def _responses(spark: SparkSession, base: str, endpoints: tuple[str, ...] | None = None) -> DataFrame:
    df = read_landed_responses(spark, base)
    if endpoints is not None:
        df = df.filter(F.col("endpoint").isin(*endpoints))
    return df


def _parsed(spark: SparkSession, base: str, endpoints=None, annual: bool = False) -> DataFrame:
    return SC.parse_responses(_responses(spark, base, endpoints), annual=annual)


def raw_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw table as stored: the snapshot and what loads have appended since."""
    if name in S.RAW_TABLES:
        return Warehouse(spark, base, base).raw(name, S.RAW_TABLES[name].schema)
    return read_table(spark, base, name)


def stored_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rows of ``raw_table`` with the columns and types that the snapshot's files have."""
    return Warehouse(spark, base, base).as_stored(name, S.RAW_TABLES[name].schema)


# Landed responses ---------------------------------------------------------


def read_landed_responses_job(spark: SparkSession, base: str) -> DataFrame:
    """Every landed response row, with the landing table's declared schema."""
    return read_landed_responses(spark, base)


def screen_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct response with its screening status: usable, or which provider failure it is."""
    return SC.screen_payloads(_responses(spark, base))


def payload_status_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run, endpoint and status: responses and distinct symbols, to watch failures and rate limits."""
    return SC.payload_status_report(_responses(spark, base))


def dedupe_latest_response(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint and company, the most recent usable response and how many usable ones landed."""
    return SC.dedupe_latest_response(_responses(spark, base))


def flatten_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Usable profile documents as flat rows of the 52 profile fields, sentinels as nulls."""
    return D.flatten_profiles(_parsed(spark, base, (S.ENDPOINT_OVERVIEW,)))


def sanitize_field_names(spark: SparkSession, base: str) -> DataFrame:
    """Every field name in usable documents with its column name, flagging names that collide."""
    return D.sanitize_field_names(_parsed(spark, base, annual=True))


def null_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Per profile field, how many values are present and how many are missing-value markers."""
    return D.null_sentinel_counts(_parsed(spark, base, (S.ENDPOINT_OVERVIEW,)))


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct measure text of income reports with the decimal it denotes (or null)."""
    return D.coerce_numeric_values(_parsed(spark, base, (S.ENDPOINT_INCOME,)))


def explode_quarterly_reports(spark: SparkSession, base: str) -> DataFrame:
    """One row per quarterly report of each usable statement document."""
    return D.explode_quarterly_reports(_parsed(spark, base, S.STATEMENT_ENDPOINTS))


def typed_income_reports(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly income reports typed as the raw income table, before constraints and keys."""
    return D.typed_income_reports(_parsed(spark, base, (S.ENDPOINT_INCOME,)))


def profile_field_drift(spark: SparkSession, base: str) -> DataFrame:
    """Which top-level profile fields appear, how often and when, to catch provider changes."""
    return D.profile_field_drift(_parsed(spark, base, (S.ENDPOINT_OVERVIEW,)))


def json_path_or_default_job(spark: SparkSession, base: str) -> DataFrame:
    """The newest reported quarter of each statement body, or 'unknown_period'."""
    rows = _responses(spark, base, S.STATEMENT_ENDPOINTS).select(
        "response_id",
        "endpoint",
        json_path_or_default(F.col("body"), "$.quarterlyReports[0].fiscalDateEnding", "unknown_period").alias(
            "latest_period"
        ),
    )
    return rows.dropDuplicates(["response_id"])


def assign_stable_ids(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """A surrogate id per response, equal on retries of one run and different across runs."""
    rid = run_id or L.new_run_id()
    return (
        _responses(spark, base)
        .select("response_id")
        .distinct()
        .select("response_id", stable_id(rid, F.col("response_id")).alias("row_id"))
    )


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run: responses, responses landing over an hour late, the longest delay and the late share."""
    return RP.late_arrival_report(_responses(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 landing delay per endpoint, to size lateness allowances."""
    return RP.approx_latency_quantiles(_responses(spark, base))


def approx_distinct_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct companies fetched per run and endpoint, from mergeable sketches."""
    return RP.approx_distinct_symbols(_responses(spark, base))


def duplicate_response_report(spark: SparkSession, base: str) -> DataFrame:
    """Companies fetched repeatedly: responses, rows, distinct bodies and fetch period."""
    return RP.duplicate_response_report(_responses(spark, base))


def restatement_audit(spark: SparkSession, base: str) -> DataFrame:
    """Income figures the provider restated between fetches of one company and quarter."""
    return RP.restatement_audit(_parsed(spark, base, (S.ENDPOINT_INCOME,)))


def annual_vs_quarterly_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Reported annual revenue against the sum of that year's quarters in the latest document."""
    return RP.annual_vs_quarterly_reconciliation(_parsed(spark, base, (S.ENDPOINT_INCOME,), annual=True))


def company_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Symbols grouped by filer and spelling, transitively, with the group's smallest symbol as id."""
    return ID.company_identity_groups(
        raw_table(spark, base, "company_overview"), _responses(spark, base), _parsed(spark, base, (S.ENDPOINT_OVERVIEW,))
    )


def company_master_records(spark: SparkSession, base: str) -> DataFrame:
    """One master record per filer from all its symbols and profiles, naming the fields in dispute."""
    companies = raw_table(spark, base, "company_overview")
    responses, parsed = _responses(spark, base), _parsed(spark, base, (S.ENDPOINT_OVERVIEW,))
    groups = ID.company_identity_groups(companies, responses, parsed)
    return ID.company_master_records(groups, companies, responses, D.flatten_profiles(parsed))


# Keyed loads ---------------------------------------------------------------


def _statement_load(spark: SparkSession, base: str, endpoint: str) -> tuple[Warehouse, L.KeyedLoad]:
    wh = Warehouse.fresh(spark, base, "load")
    load = L.statement_load(wh, _responses(spark, base, (endpoint,)), endpoint, L.new_run_id(), L.now())
    return wh, load


def load_income_statement(spark: SparkSession, base: str) -> DataFrame:
    """Rows a keyed load of the landed income reports appends to the raw income table."""
    return _statement_load(spark, base, S.ENDPOINT_INCOME)[1].run()


def load_balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Rows a keyed load of the landed balance sheets appends to the raw balance table."""
    return _statement_load(spark, base, S.ENDPOINT_BALANCE)[1].run()


def load_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    """Rows a keyed load of the landed cash-flow statements appends to the raw cash-flow table."""
    return _statement_load(spark, base, S.ENDPOINT_CASH_FLOW)[1].run()


def load_company_overview(spark: SparkSession, base: str) -> DataFrame:
    """Rows a keyed load of the landed profiles appends to the raw profile table."""
    wh = Warehouse.fresh(spark, base, "load")
    load = L.profile_load(wh, _responses(spark, base, (S.ENDPOINT_OVERVIEW,)), L.new_run_id(), L.now())
    return load.run()


def append_keyed(spark: SparkSession, base: str) -> DataFrame:
    """The raw income table after this run's keyed append."""
    wh, load = _statement_load(spark, base, S.ENDPOINT_INCOME)
    load.run()
    return wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema)


def enforce_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly income reports that break the raw table's constraints, with every reason."""
    cands = L.statement_candidates(_parsed(spark, base, (S.ENDPOINT_INCOME,)), S.ENDPOINT_INCOME)
    return L.rejected_rows(cands).select("response_id", "report_index", "reasons")


def reject_existing_keys(spark: SparkSession, base: str) -> DataFrame:
    """Income candidates a keyed append refuses: key already stored or taken earlier in the batch."""
    cands = L.statement_candidates(_parsed(spark, base, (S.ENDPOINT_INCOME,)), S.ENDPOINT_INCOME)
    return L.key_conflicts(cands, raw_table(spark, base, "income_statement")).select(
        "response_id", "report_index", "symbol", "fiscaldateending", "reason"
    )


def quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate the four raw loads reject for constraint failures."""
    wh = Warehouse.fresh(spark, base, "load")
    run_id, run_time = L.new_run_id(), L.now()
    for load in L.all_loads(wh, _responses(spark, base), run_id, run_time):
        load.quarantine()
    return L.read_quarantine(wh)


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined rows per target table and reason list."""
    q = quarantine_rows(spark, base)
    return q.groupBy("table_name", "reason").agg(
        F.count("*").alias("n_rows"),
        (F.count_distinct("record_id") + F.max(F.col("record_id").isNull().cast("int"))).alias("n_records"),
    )


def load_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table, how many landed candidates a keyed load would accept, reject or refuse."""
    stored = {name: raw_table(spark, base, name) for name in S.RAW_TABLES}
    return L.load_health(_responses(spark, base), stored)


# Models --------------------------------------------------------------------


def annual_income(spark: SparkSession, base: str) -> DataFrame:
    """Calendar-year revenue and net income per company from the raw income table."""
    return M.annual_income(raw_table(spark, base, "income_statement"))


def annual_balance(spark: SparkSession, base: str) -> DataFrame:
    """Calendar-year average total assets per company from the raw balance table."""
    return M.annual_balance(raw_table(spark, base, "balance_sheet"))


def annual_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    """Calendar-year operating cash flow per company from the raw cash-flow table."""
    return M.annual_cash_flow(raw_table(spark, base, "cash_flow"))


def _summaries(spark: SparkSession, base: str) -> DataFrame:
    return M.annual_summaries(
        raw_table(spark, base, "company_overview"),
        raw_table(spark, base, "income_statement"),
        raw_table(spark, base, "balance_sheet"),
        raw_table(spark, base, "cash_flow"),
    )


def annual_summaries(spark: SparkSession, base: str) -> DataFrame:
    """The annual summary per company and calendar year, rebuilt in full from the raw tables."""
    wh = Warehouse.fresh(spark, base, "models")
    return P.publish_annual_summaries(wh, _summaries(spark, base))


def stage_companies(spark: SparkSession, base: str) -> DataFrame:
    """The staged company view, published as a temporary view named ``stg_companies``."""
    return T.materialize_view(spark, M.stage_companies(raw_table(spark, base, "company_overview")), "stg_companies")


def curated_companies(spark: SparkSession, base: str) -> DataFrame:
    """The curated company master, written; rows over its length limits go to quarantine."""
    wh = Warehouse.fresh(spark, base, "models")
    return P.publish_curated_companies(wh, M.stage_companies(raw_table(spark, base, "company_overview")), L.new_run_id(), L.now())


def dim_companies(spark: SparkSession, base: str) -> DataFrame:
    """The company dimension of the star schema, written from the curated companies."""
    wh = Warehouse.fresh(spark, base, "models")
    run_id, t = L.new_run_id(), L.now()
    curated = P.publish_curated_companies(wh, M.stage_companies(raw_table(spark, base, "company_overview")), run_id, t)
    return wh.publish(S.DIM_COMPANIES, M.dim_companies(curated, t))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """The date dimension: every day between the earliest and latest valid reporting period, written."""
    wh = Warehouse.fresh(spark, base, "models")
    tables = [raw_table(spark, base, n) for n in ("income_statement", "balance_sheet", "cash_flow")]
    return wh.publish(S.DIM_DATE, M.dim_date(tables, L.now()))


def financial_reports_annual(spark: SparkSession, base: str) -> DataFrame:
    """The curated long table of annual report metrics, written."""
    wh = Warehouse.fresh(spark, base, "models")
    parsed = _parsed(spark, base, S.STATEMENT_ENDPOINTS, annual=True)
    return wh.publish(S.FINANCIAL_REPORTS_ANNUAL, M.financial_reports_annual(parsed, L.now()))


def economic_indicators(spark: SparkSession, base: str) -> DataFrame:
    """CPI, inflation and retail sales aligned by date from their latest fetch, written."""
    wh = Warehouse.fresh(spark, base, "models")
    return wh.publish(S.ECONOMIC_INDICATORS, M.economic_indicators(raw_table(spark, base, "macro_series"), L.now()))


def fact_financial_metrics_annual(spark: SparkSession, base: str) -> DataFrame:
    """Annual company measures with the year's mean indicators, written as the fact table."""
    wh = Warehouse.fresh(spark, base, "models")
    t = L.now()
    indicators = M.economic_indicators(raw_table(spark, base, "macro_series"), t)
    fact = M.fact_financial_metrics_annual(_summaries(spark, base), indicators, t)
    return wh.publish(S.FACT_FINANCIAL_METRICS_ANNUAL, fact)


def annual_summary_by_fiscal_year_end(spark: SparkSession, base: str) -> DataFrame:
    """The annual summary by fiscal years that end in each company's own year-end month."""
    return M.annual_summaries_by_year_end(*[raw_table(spark, base, name) for name in S.RAW_TABLES])


def sector_peer_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Each company's margin, return on assets and growth, ranked in its sector and year."""
    t = L.now()
    curated, _ = M.curated_companies(M.stage_companies(raw_table(spark, base, "company_overview")), t)
    indicators = M.economic_indicators(raw_table(spark, base, "macro_series"), t)
    fact = M.fact_financial_metrics_annual(_summaries(spark, base), indicators, t)
    return M.sector_peer_ranking(fact, M.dim_companies(curated, t))


def sector_annual_totals(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and net income per sector, reporting currency and year, currencies kept apart."""
    t = L.now()
    staged = M.stage_companies(raw_table(spark, base, "company_overview"))
    curated, _ = M.curated_companies(staged, t)
    return M.sector_annual_totals(M.dim_companies(curated, t), _summaries(spark, base))


def create_reporting_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the warehouse's four layers and twelve tables; returns the table listing."""
    wh = Warehouse.fresh(spark, base, "tables")
    return P.create_reporting_tables(wh)


# Quality suites -------------------------------------------------------------


def _suite(spark: SparkSession, base: str, suite: str) -> DataFrame:
    tables = {
        "company_overview_suite": lambda: stored_table(spark, base, "company_overview"),
        "income_statement_suite": lambda: stored_table(spark, base, "income_statement"),
        "staged_company_suite": lambda: M.stage_companies(raw_table(spark, base, "company_overview")),
    }
    return P.run_named_suite(tables[suite](), suite)


def _logged_suite(spark: SparkSession, base: str, suite: str) -> DataFrame:
    """Run a suite, append its row to a new validation log and return its checks."""
    results = _suite(spark, base, suite)
    P.record_validation_results(Warehouse.fresh(spark, base, "quality"), results, None, L.new_run_id(), L.now())
    return results


def suite_company_overview(spark: SparkSession, base: str) -> DataFrame:
    """The raw profile quality suite: seven checks on symbol, market capitalization and currency."""
    return _logged_suite(spark, base, "company_overview_suite")


def suite_income_statement(spark: SparkSession, base: str) -> DataFrame:
    """The raw income quality suite: key columns present, revenue present and not negative."""
    return _logged_suite(spark, base, "income_statement_suite")


def suite_staged_company(spark: SparkSession, base: str) -> DataFrame:
    """The staged-company quality suite: symbol present, measures numeric, four currencies allowed."""
    return _logged_suite(spark, base, "staged_company_suite")


def record_validation_results(spark: SparkSession, base: str, batch_id: str | None = None) -> DataFrame:
    """Run the three suites and append one validation-log row per suite."""
    wh = Warehouse.fresh(spark, base, "quality")
    results = (
        _suite(spark, base, "company_overview_suite")
        .unionByName(_suite(spark, base, "income_statement_suite"))
        .unionByName(_suite(spark, base, "staged_company_suite"))
    )
    return P.record_validation_results(wh, results, batch_id, L.new_run_id(), L.now())


# Repairs -------------------------------------------------------------------


def trim_strings(spark: SparkSession, base: str) -> DataFrame:
    """The raw profile table's text columns without outer white space; the key untouched."""
    return R.trim_strings(raw_table(spark, base, "company_overview"), ["symbol"], S.PROFILE_TEXT_COLUMNS[1:])


def blank_to_null(spark: SparkSession, base: str) -> DataFrame:
    """The raw profile table's blank text as null; the key and other values untouched."""
    return R.blank_to_null(raw_table(spark, base, "company_overview"), ["symbol"], S.PROFILE_TEXT_COLUMNS[1:])


def backfill_reported_currency(spark: SparkSession, base: str) -> DataFrame:
    """Income rows with missing currencies filled from the company's profile currency."""
    return R.backfill_reported_currency(raw_table(spark, base, "income_statement"), raw_table(spark, base, "company_overview"))


def lookup_company_key(spark: SparkSession, base: str) -> DataFrame:
    """Income rows with their company's filer id, flagging rows without a profile."""
    return R.lookup_company_key(raw_table(spark, base, "income_statement"), raw_table(spark, base, "company_overview"))


def quarterly_metrics_long(spark: SparkSession, base: str) -> DataFrame:
    """The raw income table unpivoted to one row per company, period and non-null metric."""
    income = raw_table(spark, base, "income_statement")
    long = income.unpivot(
        ["symbol", "fiscaldateending", "reportedcurrency"], S.INCOME_MEASURES, "metric_name", "metric_value"
    )
    return long.filter(F.col("metric_value").isNotNull())


# Reconciliation reports over the raw tables ---------------------------------


def ttm_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Profile trailing-twelve-month revenue against the latest four stored quarters."""
    return RP.ttm_reconciliation(raw_table(spark, base, "company_overview"), raw_table(spark, base, "income_statement"))


def quarterly_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Quarters missing between each company's first and last stored income quarter."""
    return RP.quarterly_coverage_gaps(raw_table(spark, base, "income_statement"))


def orphan_statements(spark: SparkSession, base: str) -> DataFrame:
    """Symbols with stored statements but no stored profile, which the annual summary drops."""
    return RP.orphan_statements(
        raw_table(spark, base, "company_overview"),
        raw_table(spark, base, "income_statement"),
        raw_table(spark, base, "balance_sheet"),
        raw_table(spark, base, "cash_flow"),
    )


def currency_mix_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Company-years whose income quarters report in more than one currency."""
    return RP.currency_mix_by_year(raw_table(spark, base, "income_statement"))


def refetch_list(spark: SparkSession, base: str) -> DataFrame:
    """Company documents to fetch first: the latest request failed, or there was none."""
    return RP.refetch_list(_responses(spark, base))


def statement_consistency_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each company's quarterly statements against each other, with the gaps between them."""
    return RP.statement_consistency_audit(_parsed(spark, base, S.STATEMENT_ENDPOINTS))


def solvency_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each company's latest equity ratio, its change over a year and how long it has been falling."""
    return RP.solvency_trend(_parsed(spark, base, (S.ENDPOINT_BALANCE,)))


def income_statement_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each quarterly income report, with the time in which it was valid."""
    reports = L.statement_candidates(_parsed(spark, base, (S.ENDPOINT_INCOME,)), S.ENDPOINT_INCOME).rows
    valid = reports.filter(F.size("reasons") == 0).withColumn("fiscal_date_ending", strict_date(F.col("fiscaldateending")))
    return report_versions(
        valid, ["symbol", "fiscal_date_ending"], ["reportedcurrency", *S.INCOME_MEASURES],
        at="fetched_at", ties=[F.col("response_id"), F.negative("report_index")],
    )


# Whole runs and streams -------------------------------------------------------


def full_refresh_run(spark: SparkSession, base: str) -> DataFrame:
    """Load, validate, stage, validate again and rebuild the annual summary in one run."""
    wh = Warehouse.fresh(spark, base, "refresh")
    return P.full_refresh(wh, _responses(spark, base), L.new_run_id(), L.now()).summary


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """A full refresh, then every curated and star-schema table; the annual fact table, read by name."""
    wh = Warehouse.fresh(spark, base, "refresh")
    return P.refresh_warehouse(wh, _responses(spark, base), raw_table(spark, base, "macro_series"), L.new_run_id(), L.now())


def data_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every table of a refreshed warehouse column by column: type, fill and distinct values."""
    wh = Warehouse.fresh(spark, base, "refresh")
    P.refresh_warehouse(wh, _responses(spark, base), raw_table(spark, base, "macro_series"), L.new_run_id(), L.now())
    return P.describe_warehouse(wh)


def annual_summary_changes(spark: SparkSession, base: str) -> DataFrame:
    """Annual figures that loading the landed responses adds or changes, with the values before."""
    return P.annual_summary_changes(Warehouse.fresh(spark, base, "changes"), _responses(spark, base), L.new_run_id(), L.now())


def replay_quarantined_reports(spark: SparkSession, base: str) -> DataFrame:
    """Measures of reports that were quarantined for a misspelt period and could be loaded after all."""
    wh = Warehouse.fresh(spark, base, "replay")
    return P.replay_quarantined_reports(wh, _responses(spark, base), L.new_run_id(), L.now())


def compact_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Load the responses period by period, merge the partitions this leaves, and read the raw income table."""
    wh = Warehouse.fresh(spark, base, "compact")
    P.load_history(wh, _responses(spark, base), L.new_run_id(), L.now())
    P.compact_raw_tables(wh)
    return wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema)


def annual_figure_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Every quarterly value behind the annual summary, with its response and ingestion run."""
    wh = Warehouse.fresh(spark, base, "lineage")
    return P.annual_figure_lineage(wh, _responses(spark, base), L.new_run_id(), L.now())


def withdraw_ingestion_run(spark: SparkSession, base: str, batch_id: str | None = None) -> DataFrame:
    """Load all responses, then undo one ingestion run: by default the one behind most new rows."""
    wh, responses = Warehouse.fresh(spark, base, "withdraw"), _responses(spark, base)
    P.load_raw_tables(wh, responses, L.new_run_id(), L.now())
    # Without any new row there is no run to undo, and an empty name matches none.
    batch_id = batch_id or P.most_loaded_batch(wh) or ""
    return P.withdraw_ingestion_run(wh, responses, batch_id, L.new_run_id(), L.now())


def stream_load_income_statement(spark: SparkSession, base: str) -> DataFrame:
    """Income reports loaded from the landing stream, first landed wins; the rows appended."""
    wh = Warehouse.fresh(spark, base, "stream")
    return ST.stream_keyed_load(spark, base, wh, S.ENDPOINT_INCOME)


def stream_load_company_overview(spark: SparkSession, base: str) -> DataFrame:
    """Profiles loaded from the landing stream, each new symbol once; the rows appended."""
    wh = Warehouse.fresh(spark, base, "stream")
    return ST.stream_keyed_load(spark, base, wh, None).select(*S.PROFILE_TEXT_COLUMNS)


def stream_annual_summaries(spark: SparkSession, base: str) -> DataFrame:
    """The annual summary, kept up to date by a stream that loads all four raw tables."""
    return ST.stream_annual_summaries(spark, base, Warehouse.fresh(spark, base, "stream"))


def stream_response_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of responses by endpoint and status, kept by a streaming aggregate."""
    wh = Warehouse.fresh(spark, base, "stream")
    return ST.stream_response_status_counts(spark, base, wh)


# Reference SQL (DuckDB dialect) of the unpivot, used to test it.
QUARTERLY_METRICS_LONG_SQL = """
SELECT symbol, fiscaldateending, reportedcurrency, metric_name, metric_value
FROM (UNPIVOT (SELECT symbol, fiscaldateending, reportedcurrency, {measures} FROM income_statement)
      ON {measures} INTO NAME metric_name VALUE metric_value)
WHERE metric_value IS NOT NULL
""".format(measures=", ".join(S.INCOME_MEASURES))
