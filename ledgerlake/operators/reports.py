"""Monitoring and reconciliation reports over the landing table and raw tables.

Every report is a grouped aggregate with map-side combining or a join on
keys; none gathers a group's rows in one task.  Where a per-group top-k is
needed, ``row_number() <= k`` lets Spark limit each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import (
    coerce_decimal,
    is_blank,
    normalize_symbol,
    seconds_between,
    strict_date,
    trim_unicode,
)
from ledgerlake.operators import documents as D
from ledgerlake.operators.screening import STATUS_OK, evaluate_once, parse_responses, usable

# Parts among which the responses for one document are shared when they are joined with it.
PARTS = 16


def _delay_seconds() -> Column:
    """Landing delay in whole seconds, rounded down."""
    return seconds_between(F.col("fetched_at"), F.col("landed_at"))


def _distinct_delays(responses: DataFrame, *cols: str) -> DataFrame:
    return responses.select("response_id", *cols, _delay_seconds().alias("delay")).dropDuplicates(["response_id"])


def late_arrival_report(responses: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per run: responses, late responses, the longest delay and the late share."""
    d = _distinct_delays(responses, "batch_id")
    return d.groupBy("batch_id").agg(
        F.count("*").alias("n_responses"),
        F.count_if(F.col("delay") > late_after_seconds).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_responses"))


def approx_latency_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 landing delay per endpoint.

    ``percentile_approx`` returns observed values whose rank is within
    ``n / accuracy`` of the exact rank, from a mergeable sketch.
    """
    d = _distinct_delays(responses, "endpoint")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("endpoint").agg(q.alias("q")).select(
        "endpoint",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_symbols(responses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct normalized symbols per run and endpoint.

    Uses mergeable HLL sketches; small groups stay in the sketch's exact
    list mode, and large ones have a relative error near 1%.
    """
    sym = normalize_symbol(F.col("requested_symbol"))
    return responses.groupBy("batch_id", "endpoint").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sym, lg_config_k)).cast("double").alias("approx_symbols")
    )


def duplicate_response_report(responses: DataFrame) -> DataFrame:
    """Per endpoint and symbol fetched at least twice: responses, rows, distinct bodies, period.

    Bodies are compared by their SHA-256 digest, so the distinct count does
    not shuffle the body texts.
    """
    rows = responses.select(
        "endpoint",
        normalize_symbol(F.col("requested_symbol")).alias("symbol"),
        "response_id",
        "fetched_at",
        F.sha2(F.col("body"), 256).alias("body_digest"),
    )
    return (
        rows.groupBy("endpoint", "symbol")
        .agg(
            F.count_distinct("response_id").alias("n_responses"),
            F.count("*").alias("n_rows"),
            F.count_distinct("body_digest").alias("n_bodies"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(F.col("n_responses") >= 2)
    )


def restatement_audit(parsed: DataFrame) -> DataFrame:
    """Income figures with different values across fetches of one company and quarter."""
    typed = D.typed_statement_reports(parsed, S.ENDPOINT_INCOME)
    typed = typed.withColumn("fiscal_date_ending", strict_date(F.col("fiscaldateending"))).filter(
        F.col("symbol").isNotNull() & F.col("fiscal_date_ending").isNotNull()
    )
    long = typed.select(
        "symbol",
        "fiscal_date_ending",
        "response_id",
        "report_index",
        "fetched_at",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(m).alias("value")) for m in S.INCOME_MEASURES])
        ).alias("mv"),
    ).select("*", "mv.metric_name", "mv.value").drop("mv").filter(F.col("value").isNotNull())
    latest_order = F.struct("fetched_at", "response_id", F.negative("report_index"))
    return (
        long.groupBy("symbol", "fiscal_date_ending", "metric_name")
        .agg(
            F.count_distinct("value").alias("n_values"),
            F.count_distinct("response_id").alias("n_responses"),
            F.max_by("value", latest_order).alias("_latest"),
            F.min_by("value", F.struct("fetched_at", "response_id", "report_index")).alias("first_value"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("latest_fetched_at"),
        )
        .filter(F.col("n_values") >= 2)
        .select(
            "symbol", "fiscal_date_ending", "metric_name", "n_values", "n_responses", "first_value",
            F.col("_latest").alias("latest_value"), "first_fetched_at", "latest_fetched_at",
        )
    )


def annual_vs_quarterly_reconciliation(parsed: DataFrame) -> DataFrame:
    """Reported annual revenue against the sum of that fiscal year's quarters, per latest document.

    The comparison is computed inside each document with array functions;
    the latest document of each company is then chosen with a partial
    ``max_by`` over (fetched_at, response_id), so the documents are parsed
    once and only the small per-year results are shuffled.
    """
    quarters = F.transform(
        "reports",
        lambda q: F.named_struct(
            F.lit("d"), strict_date(q["fiscalDateEnding"]), F.lit("rev"), coerce_decimal(q["totalRevenue"])
        ),
    )
    docs = evaluate_once(
        usable(parsed, [S.ENDPOINT_INCOME]).select(
            normalize_symbol(F.col("requested_symbol")).alias("symbol"),
            "fetched_at",
            "response_id",
            "reports",
            "annual_reports",
        ),
        quarters.alias("quarters"),
    )

    def year_row(a: Column) -> Column:
        e = strict_date(a["fiscalDateEnding"])
        inside = F.filter("quarters", lambda q: q["d"].isNotNull() & (q["d"] > F.add_months(e, -12)) & (q["d"] <= e))
        total = F.aggregate(
            inside,
            F.lit(None).cast("decimal(38,6)"),
            lambda acc, q: F.when(q["rev"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + q["rev"]),
        )
        return F.named_struct(
            F.lit("fiscal_date_ending"), e,
            F.lit("annual_revenue"), coerce_decimal(a["totalRevenue"]),
            F.lit("n_quarters"), F.size(inside).cast("int"),
            F.lit("quarters_revenue"), total.cast("decimal(38,6)"),
        )

    per_doc = docs.select("symbol", "fetched_at", "response_id", F.transform("annual_reports", year_row).alias("years"))
    latest = per_doc.groupBy("symbol").agg(
        F.max_by("years", F.struct("fetched_at", "response_id")).alias("years")
    )
    rows = latest.select("symbol", F.inline("years")).filter(F.col("fiscal_date_ending").isNotNull())
    return rows.dropDuplicates(["symbol", "fiscal_date_ending"]).select(
        "symbol",
        "fiscal_date_ending",
        "annual_revenue",
        "quarters_revenue",
        "n_quarters",
        (F.col("annual_revenue") - F.col("quarters_revenue")).cast("decimal(38,6)").alias("difference"),
    )


def ttm_reconciliation(companies: DataFrame, income: DataFrame) -> DataFrame:
    """Profile trailing-twelve-month revenue against the latest four stored quarters."""
    dated = income.select(
        "symbol", strict_date(F.col("fiscaldateending")).alias("d"), "totalrevenue"
    ).filter(F.col("d").isNotNull())
    per_date = dated.groupBy("symbol", "d").agg(F.sum("totalrevenue").alias("rev"))
    w = Window.partitionBy("symbol").orderBy(F.col("d").desc())
    latest4 = per_date.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 4)
    per_symbol = latest4.groupBy("symbol").agg(
        F.max("d").alias("latest_period"),
        F.count("*").cast("int").alias("n_quarters"),
        F.sum("rev").cast("decimal(38,6)").alias("quarters_revenue"),
    )
    return companies.select("symbol", F.col("revenuettm").alias("revenue_ttm")).join(per_symbol, "symbol").select(
        "symbol",
        "latest_period",
        "n_quarters",
        "revenue_ttm",
        "quarters_revenue",
        (F.col("revenue_ttm") - F.col("quarters_revenue")).cast("decimal(38,6)").alias("difference"),
    )


def quarterly_coverage_gaps(income: DataFrame) -> DataFrame:
    """Quarters missing between each company's first and last stored quarter.

    Expected quarters are generated per company from its first and last
    month (a range bounded by the calendar span) and anti-joined against the
    months that have a row.
    """
    dated = income.select("symbol", strict_date(F.col("fiscaldateending")).alias("d")).filter(
        F.col("d").isNotNull()
    )
    months = dated.select("symbol", F.trunc("d", "month").alias("month")).distinct()
    bounds = months.groupBy("symbol").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    expected = bounds.select(
        "symbol", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTH"))).alias("month")
    )
    missing = expected.join(months, ["symbol", "month"], "left_anti")
    return missing.select("symbol", F.last_day("month").alias("missing_period"))


def orphan_statements(
    companies: DataFrame, income: DataFrame, balance: DataFrame, cash_flow: DataFrame
) -> DataFrame:
    """Symbols with stored statements but no stored profile."""
    tagged = (
        income.select("symbol", F.lit(1).alias("i"), F.lit(0).alias("b"), F.lit(0).alias("c"))
        .unionByName(balance.select("symbol", F.lit(0).alias("i"), F.lit(1).alias("b"), F.lit(0).alias("c")))
        .unionByName(cash_flow.select("symbol", F.lit(0).alias("i"), F.lit(0).alias("b"), F.lit(1).alias("c")))
    )
    per_symbol = tagged.groupBy("symbol").agg(
        (F.sum("i") > 0).alias("in_income"),
        (F.sum("b") > 0).alias("in_balance"),
        (F.sum("c") > 0).alias("in_cash_flow"),
        F.count("*").alias("n_rows"),
    )
    return per_symbol.join(companies.select("symbol"), "symbol", "left_anti")


def currency_mix_by_year(income: DataFrame) -> DataFrame:
    """Company-years whose income quarters report in more than one currency."""
    code = F.upper(trim_unicode(F.col("reportedcurrency")))
    dated = income.select(
        "symbol",
        F.year(strict_date(F.col("fiscaldateending"))).alias("fiscal_year"),
        F.when(~is_blank(code), code).alias("code"),
    ).filter(F.col("fiscal_year").isNotNull())
    return (
        dated.groupBy("symbol", "fiscal_year")
        .agg(F.sort_array(F.collect_set("code")).alias("currencies"), F.count("*").alias("n_quarters"))
        .filter(F.size("currencies") >= 2)
    )


# Reference SQL (DuckDB dialect) of the reports fully fixed by the tables, used to test them.
_VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match(fiscaldateending, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(fiscaldateending AS DATE) END"
)

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, batch_id,
         CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS delay
  FROM api_responses
)
SELECT batch_id, COUNT(*) AS n_responses, COUNT(*) FILTER (WHERE delay > 3600) AS n_late,
       MAX(delay) AS max_delay_seconds,
       CAST(COUNT(*) FILTER (WHERE delay > 3600) AS DOUBLE) / COUNT(*) AS late_share
FROM r GROUP BY batch_id
"""

DUPLICATE_RESPONSE_REPORT_SQL = """
SELECT endpoint, upper(trim(requested_symbol)) AS symbol, COUNT(DISTINCT response_id) AS n_responses,
       COUNT(*) AS n_rows, COUNT(DISTINCT body) AS n_bodies,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM api_responses GROUP BY 1, 2 HAVING COUNT(DISTINCT response_id) >= 2
"""

ORPHAN_STATEMENTS_SQL = """
WITH t AS (
  SELECT symbol, 1 AS i, 0 AS b, 0 AS c FROM income_statement
  UNION ALL SELECT symbol, 0, 1, 0 FROM balance_sheet
  UNION ALL SELECT symbol, 0, 0, 1 FROM cash_flow
)
SELECT symbol, SUM(i) > 0 AS in_income, SUM(b) > 0 AS in_balance, SUM(c) > 0 AS in_cash_flow,
       COUNT(*) AS n_rows
FROM t WHERE symbol NOT IN (SELECT symbol FROM company_overview WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

TTM_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT symbol, {_VALID_DATE_SQL} AS d, totalrevenue FROM income_statement
), p AS (
  SELECT symbol, d, SUM(totalrevenue) AS rev FROM d WHERE d IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d DESC) AS rn FROM p
), q AS (
  SELECT symbol, MAX(d) AS latest_period, CAST(COUNT(*) AS INTEGER) AS n_quarters,
         CAST(SUM(rev) AS DECIMAL(38,6)) AS quarters_revenue
  FROM r WHERE rn <= 4 GROUP BY symbol
)
SELECT co.symbol, q.latest_period, q.n_quarters, co.revenuettm AS revenue_ttm, q.quarters_revenue,
       CAST(co.revenuettm - q.quarters_revenue AS DECIMAL(38,6)) AS difference
FROM company_overview co JOIN q ON q.symbol = co.symbol
"""

QUARTERLY_COVERAGE_GAPS_SQL = f"""
WITH m AS (
  SELECT DISTINCT symbol, date_trunc('month', d)::DATE AS month
  FROM (SELECT symbol, {_VALID_DATE_SQL} AS d FROM income_statement) WHERE d IS NOT NULL
), b AS (
  SELECT symbol, MIN(month) AS lo, MAX(month) AS hi FROM m GROUP BY symbol
), e AS (
  SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 3 MONTH))::DATE AS month FROM b
)
SELECT e.symbol, last_day(e.month) AS missing_period
FROM e ANTI JOIN m ON m.symbol = e.symbol AND m.month = e.month
"""


def refetch_list(responses: DataFrame) -> DataFrame:
    """Company documents whose latest request failed or that were never requested.

    Every symbol requested anywhere is looked up at each of the four endpoints. Failures
    since the last success are counted by joining the responses with one row per document,
    repeated for several parts, so a symbol requested very often is shared among tasks.
    """
    order = F.struct("fetched_at", "response_id")
    # One row per response without its text; kept, as the bodies would be parsed again for the count.
    seen = (
        parse_responses(responses, keep_doc=False)
        .select("endpoint", normalize_symbol(F.col("requested_symbol")).alias("symbol"), "response_id", "fetched_at", "status")
        .dropDuplicates(["response_id"])
        .checkpoint()
    )
    latest = seen.groupBy("endpoint", "symbol").agg(
        F.max_by("status", order).alias("status"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("status") == STATUS_OK, order)).alias("_last_ok"),
    )
    wanted = (
        seen.select("symbol").distinct()
        .select("symbol", F.explode(F.array(*[F.lit(e) for e in S.ENDPOINTS])).alias("endpoint"))
        .join(latest, ["endpoint", "symbol"], "left")
        .filter(F.col("status").isNull() | (F.col("status") != STATUS_OK))
    )
    parts = wanted.select("endpoint", "symbol", "_last_ok", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    failed = (
        seen.withColumn("_part", F.pmod(F.xxhash64("response_id"), F.lit(PARTS)).cast("int"))
        .join(parts, ["endpoint", "symbol", "_part"])
        .filter(F.col("_last_ok").isNull() | (order > F.col("_last_ok")))
        .groupBy("endpoint", "symbol").agg(F.count("*").alias("n_failed"))
    )
    return wanted.join(failed, ["endpoint", "symbol"], "left").select(
        "endpoint",
        "symbol",
        F.coalesce("status", F.lit("never_requested")).alias("status"),
        "last_fetched_at",
        F.col("_last_ok.fetched_at").alias("last_ok_at"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
    )


# What each statement adds to the comparison: result column and report key.
_CONSISTENCY_FIELDS = {
    S.ENDPOINT_BALANCE: {
        "total_assets": "totalAssets", "total_liabilities": "totalLiabilities", "total_equity": "totalShareholderEquity",
    },
    S.ENDPOINT_INCOME: {"net_income": "netIncome"},
    S.ENDPOINT_CASH_FLOW: {"cash_flow_net_income": "netIncome"},
}


def statement_consistency_audit(parsed: DataFrame) -> DataFrame:
    """Assets against liabilities and equity, and net income of the income against the cash-flow statement.

    Uses each company's latest usable document of every statement. A quarter found in
    any of the three gives a row. Documents are cut down to the compared figures before the
    latest is chosen, and are aligned by one aggregate per company and quarter.
    """
    fields = {name: (endpoint, key) for endpoint, found in _CONSISTENCY_FIELDS.items() for name, key in found.items()}
    figures = F.transform(
        "reports",
        lambda r, i: F.struct(
            strict_date(r["fiscalDateEnding"]).alias("fiscal_date_ending"),
            i.alias("place"),
            *[F.when(F.col("endpoint") == e, coerce_decimal(r[key])).alias(name) for name, (e, key) in fields.items()],
        ),
    )
    documents = usable(parsed, S.STATEMENT_ENDPOINTS).select(
        "endpoint", normalize_symbol(F.col("requested_symbol")).alias("symbol"), "fetched_at", "response_id", figures.alias("figures")
    )
    latest = documents.groupBy("endpoint", "symbol").agg(
        F.max_by("figures", F.struct("fetched_at", "response_id")).alias("figures")
    )
    quarters = latest.select("endpoint", "symbol", F.inline("figures")).filter(F.col("fiscal_date_ending").isNotNull())

    def first(name: str, endpoint: str):
        # A struct keeps a null of the first report from being passed over.
        place = F.when(F.col("endpoint") == endpoint, F.col("place"))
        return F.min_by(F.struct(name), place)[name].alias(name)

    aligned = quarters.groupBy("symbol", "fiscal_date_ending").agg(*[first(name, e) for name, (e, _) in fields.items()])
    balance_gap = F.col("total_assets") - F.col("total_liabilities") - F.col("total_equity")
    return aligned.select(
        "symbol", "fiscal_date_ending", "total_assets", "total_liabilities", "total_equity",
        balance_gap.cast("decimal(38,6)").alias("balance_gap"),
        "net_income", "cash_flow_net_income",
        (F.col("net_income") - F.col("cash_flow_net_income")).cast("decimal(38,6)").alias("net_income_gap"),
    )


def solvency_trend(parsed: DataFrame) -> DataFrame:
    """Each company's latest equity ratio, its change over a year and for how many quarters it has fallen.

    Uses the latest usable balance sheet. A quarter without equity, or with assets that are not
    above zero, counts as missing, and of several reports in one month the first counts. A
    company's ratios, one a month at most, are held in a map and looked up from there.
    """
    quarters = F.transform(
        "reports",
        lambda r, i: F.struct(
            strict_date(r["fiscalDateEnding"]).alias("period"),
            i.alias("place"),
            coerce_decimal(r["totalShareholderEquity"]).cast("double").alias("equity"),
            coerce_decimal(r["totalAssets"]).cast("double").alias("assets"),
        ),
    )
    latest = (
        usable(parsed, [S.ENDPOINT_BALANCE])
        .select(normalize_symbol(F.col("requested_symbol")).alias("symbol"), "fetched_at", "response_id", quarters.alias("quarters"))
        .groupBy("symbol").agg(F.max_by("quarters", F.struct("fetched_at", "response_id")).alias("quarters"))
        .select("symbol", F.inline("quarters")).filter(F.col("period").isNotNull())
    )
    month = F.year("period") * 12 + F.month("period")
    monthly = latest.groupBy("symbol", month.alias("month")).agg(
        F.min_by(F.struct("period", "equity", "assets"), "place").alias("q")
    )
    ratios = monthly.select(
        "symbol", "month", "q.period", F.when(F.col("q.assets") > 0, F.col("q.equity") / F.col("q.assets")).alias("ratio")
    ).filter(F.col("ratio").isNotNull())
    by_symbol = ratios.groupBy("symbol").agg(
        F.max(F.struct("month", "period", "ratio")).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", "ratio"))).alias("ratios"),
    )

    def before(months):
        return F.try_element_at("ratios", (F.col("last.month") - months).cast("int"))

    # The first quarter, going back, that did not fall; the earliest one never did.
    steady = F.filter(
        F.sequence(F.lit(0), F.size("ratios")), lambda k: ~F.coalesce(before(3 * k) < before(3 * k + 3), F.lit(False))
    )
    return by_symbol.select(
        "symbol",
        F.col("last.period").alias("latest_period"),
        F.col("last.ratio").alias("equity_ratio"),
        (F.col("last.ratio") - before(F.lit(12))).alias("year_change"),
        steady[0].cast("int").alias("falling_quarters"),
    )
