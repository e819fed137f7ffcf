"""Reporting models: staged companies, annual rollups, curated tables, star schema.

Quarterly tables are aggregated to one row per company and calendar year
*before* they are joined, so the joins see one row per key and no quarter
fans out against another.  All aggregates are partial (map-side) aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import (
    clean_name_col,
    coerce_decimal,
    is_blank,
    normalize_label,
    null_sentinel,
    strict_date,
    timestamp_ntz_literal,
    trim_unicode,
)
from ledgerlake.operators.screening import evaluate_once, usable


def run_time_col(run_time: _dt.datetime | None) -> Column:
    """The run's timestamp as a zone-less timestamp; the current local time when not given."""
    if run_time is None:
        return F.localtimestamp()
    return timestamp_ntz_literal(run_time)


def mean(c: Column) -> Column:
    """Arithmetic mean of the non-null values as a double; null when there are none."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def rollup_period(
    df: DataFrame,
    keys: list[str],
    date_col: str,
    sums: dict[str, str] | None = None,
    means: dict[str, str] | None = None,
) -> DataFrame:
    """Aggregate dated rows to one row per key and calendar year.

    Rows whose period text is not a real YYYY-MM-DD date are left out.  Flows
    (``sums``) are summed and balances (``means``) averaged, over non-null
    values; an all-null group gives null and the row is kept.
    """
    dated = df.withColumn("_period", strict_date(F.col(date_col))).filter(F.col("_period").isNotNull())
    aggs = [F.sum(src).alias(out) for out, src in (sums or {}).items()]
    aggs += [mean(F.col(src)).alias(out) for out, src in (means or {}).items()]
    return dated.groupBy(*keys, F.year("_period").alias("fiscal_year")).agg(*aggs)


def annual_income(income: DataFrame) -> DataFrame:
    """Calendar-year revenue and net income sums per symbol."""
    return rollup_period(
        income, ["symbol"], "fiscaldateending",
        sums={"annual_revenue": "totalrevenue", "annual_net_income": "netincome"},
    )


def annual_balance(balance: DataFrame) -> DataFrame:
    """Calendar-year mean total assets per symbol."""
    return rollup_period(balance, ["symbol"], "fiscaldateending", means={"avg_total_assets": "totalassets"})


def annual_cash_flow(cash_flow: DataFrame) -> DataFrame:
    """Calendar-year operating cash flow sums per symbol."""
    return rollup_period(
        cash_flow, ["symbol"], "fiscaldateending", sums={"annual_operating_cash_flow": "operatingcashflow"}
    )


def annual_summaries(
    companies: DataFrame, income: DataFrame, balance: DataFrame, cash_flow: DataFrame
) -> DataFrame:
    """Annual revenue, net income, average assets and operating cash flow per company.

    Years come from income only; income of a symbol without a profile is
    dropped.  Balance and cash-flow figures join on symbol and the income
    year and are null when absent.  Currencies are neither grouped nor converted.
    """
    profiled = companies.select("symbol").filter(F.col("symbol").isNotNull())
    years = annual_income(income).join(profiled, "symbol", "left_semi")
    return (
        years.join(annual_balance(balance), ["symbol", "fiscal_year"], "left")
        .join(annual_cash_flow(cash_flow), ["symbol", "fiscal_year"], "left")
        .select(
            F.col("symbol").alias("company_symbol"),
            "fiscal_year",
            "annual_revenue",
            "annual_net_income",
            "avg_total_assets",
            "annual_operating_cash_flow",
        )
        .orderBy("company_symbol", "fiscal_year")
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Company-years of ``after`` that ``before`` lacks or has with other figures, with both values of each.

    Nulls equal each other. Averages differ only beyond a relative 1e-9, as their last digits
    depend on the order of summation.
    """
    keys = ["company_symbol", "fiscal_year"]
    measures = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.lit(True).alias("_known"), *[F.col(m).alias(f"previous_{m}") for m in measures])

    def differs(m: str) -> Column:
        a, b = F.col(m), F.col(f"previous_{m}")
        if m != "avg_total_assets":
            return ~a.eqNullSafe(b)
        apart = F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))

    changed = differs(measures[0])
    for m in measures[1:]:
        changed = changed | differs(m)
    change = F.when(F.col("_known").isNull(), "new").when(changed, "changed")
    return (
        after.join(old, keys, "left").withColumn("change", change).filter(F.col("change").isNotNull())
        .select(*keys, "change", *[c for m in measures for c in (m, f"previous_{m}")])
    )


# The quarterly measure behind each figure of the annual summary, by raw table.
SUMMARY_MEASURES = {
    S.INCOME_STATEMENT.name: {"annual_revenue": "totalrevenue", "annual_net_income": "netincome"},
    S.BALANCE_SHEET.name: {"avg_total_assets": "totalassets"},
    S.CASH_FLOW.name: {"annual_operating_cash_flow": "operatingcashflow"},
}


def annual_figure_lineage(summary: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every quarterly value behind a figure of the annual summary, with the response it came from.

    ``tables`` has the statement tables by name, with the origin that loads keep for each
    row: response, ingestion run and fetch time. It is null for rows of a snapshot.
    """
    quarters = None
    for name, figures in SUMMARY_MEASURES.items():
        values = F.array(*[F.struct(F.lit(f).alias("figure"), F.col(m).alias("quarter_value")) for f, m in figures.items()])
        rows = tables[name].select(
            F.col("symbol").alias("company_symbol"), strict_date(F.col("fiscaldateending")).alias("fiscal_date_ending"),
            *S.ORIGIN, F.inline(values),
        )
        quarters = rows if quarters is None else quarters.unionByName(rows)
    quarters = quarters.filter("quarter_value IS NOT NULL AND fiscal_date_ending IS NOT NULL")
    used = quarters.withColumn("fiscal_year", F.year("fiscal_date_ending"))
    return used.join(summary, ["company_symbol", "fiscal_year"], "left_semi").select(
        "company_symbol", "fiscal_year", "figure", "fiscal_date_ending", "quarter_value", *S.ORIGIN
    )


MONTHS = "january february march april may june july august september october november december".split()


def annual_summaries_by_year_end(
    companies: DataFrame, income: DataFrame, balance: DataFrame, cash_flow: DataFrame
) -> DataFrame:
    """The annual summary by fiscal years that end in the company's own year-end month.

    The month is the profile's ``fiscalyearend``, December where it names none. All three
    statements are summed by calendar month first, so at most one row a month meets the profile.
    """
    sources = {"revenue": "totalrevenue", "net_income": "netincome", "assets": "totalassets", "cash_flow": "operatingcashflow"}
    every = None
    for statement in (income, balance, cash_flow):
        rows = statement.select(
            "symbol",
            F.trunc(strict_date(F.col("fiscaldateending")), "month").alias("month"),
            F.lit(statement is income).alias("is_income"),
            *[
                (F.col(column) if column in statement.columns else F.lit(None).cast(S.DECIMAL)).alias(name)
                for name, column in sources.items()
            ],
        ).filter(F.col("month").isNotNull())
        every = rows if every is None else every.unionByName(rows)
    monthly = every.groupBy("symbol", "month").agg(
        F.bool_or("is_income").alias("has_income"),
        F.count("assets").alias("n_assets"),
        *[F.sum(name).alias(name) for name in sources],
    )
    last_month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(trim_unicode(F.col("fiscalyearend"))))
    ends = companies.select("symbol", F.coalesce(F.nullif(last_month, F.lit(0)), F.lit(12)).alias("last_month"))
    months_left = F.pmod(F.col("last_month") - F.month("month"), F.lit(12)).cast("int")
    return (
        monthly.join(ends, "symbol")
        .groupBy("symbol", F.last_day(F.add_months("month", months_left)).alias("fiscal_year_end"))
        .agg(
            F.bool_or("has_income").alias("has_income"),
            F.sum("revenue").alias("annual_revenue"),
            F.sum("net_income").alias("annual_net_income"),
            F.try_divide(F.sum("assets").cast("double"), F.sum("n_assets")).alias("avg_total_assets"),
            F.sum("cash_flow").alias("annual_operating_cash_flow"),
        )
        .filter("has_income")
        .select(
            F.col("symbol").alias("company_symbol"), F.year("fiscal_year_end").alias("fiscal_year"), "fiscal_year_end",
            "annual_revenue", "annual_net_income", "avg_total_assets", "annual_operating_cash_flow",
        )
    )


def stage_companies(companies: DataFrame) -> DataFrame:
    """The cleaned company view: eleven columns, normalized sector and industry labels."""
    return companies.select(
        "symbol",
        "name",
        normalize_label(F.col("sector")).alias("sector"),
        normalize_label(F.col("industry")).alias("industry"),
        "country",
        "currency",
        strict_date(F.col("latestquarter")).alias("latest_quarter"),
        F.col("marketcapitalization").alias("market_capitalization"),
        "eps",
        F.col("revenuettm").alias("revenue_ttm"),
        F.col("_load_timestamp").alias("loaded_at"),
    )


def over_limits(df: DataFrame, limits: dict[str, int]) -> Column:
    """True when any text column is longer (in characters) than its limit."""
    conds = [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def curated_companies(staged: DataFrame, run_time: _dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Curated company master rows, and the staged rows that exceed its limits."""
    too_long = over_limits(staged, S.CURATED_COMPANIES.max_lengths)
    cols = ["symbol", "name", "sector", "industry", "country", "currency", "latest_quarter", "market_capitalization"]
    flagged = staged.withColumn("_too_long", too_long)
    accepted = flagged.filter(~F.col("_too_long")).select(*cols, run_time_col(run_time).alias("_loaded_at"))
    rejected = flagged.filter(F.col("_too_long")).drop("_too_long")
    return accepted, rejected


def dim_companies(curated: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """The company dimension: curated columns with company_ prefixes and a processing time."""
    return curated.select(
        F.col("symbol").alias("company_symbol"),
        F.col("name").alias("company_name"),
        F.col("sector").alias("company_sector"),
        F.col("industry").alias("company_industry"),
        F.col("country").alias("company_country"),
        F.col("currency").alias("company_currency"),
        run_time_col(run_time).alias("_processed_at"),
    )


def dim_date(period_texts: list[DataFrame], run_time: _dt.datetime | None = None) -> DataFrame:
    """One row per calendar day between the earliest and latest valid period date.

    The day range is generated from a one-row min/max aggregate; its size is
    bounded by the calendar span, not by the number of input rows.
    """
    dates = None
    for df in period_texts:
        d = df.select(strict_date(F.col("fiscaldateending")).alias("d"))
        dates = d if dates is None else dates.unionByName(d)
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        run_time_col(run_time).alias("_processed_at"),
    )


def financial_reports_annual(parsed: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """The long table of annual report metrics, one row per company, period, statement and metric.

    ``parsed`` is ``parse_responses(..., annual=True)``.  For each company,
    period end and statement type the report of the earliest fetch is used.
    """
    report_type = F.create_map(*[x for kv in S.REPORT_TYPES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    rows = usable(parsed, S.STATEMENT_ENDPOINTS).select(
        "response_id",
        "fetched_at",
        report_type[F.col("endpoint")].alias("report_type"),
        F.col("doc").getItem("symbol").alias("symbol"),
        F.posexplode("annual_reports").alias("idx", "report"),
    )
    rows = rows.withColumn("fiscal_date_ending", strict_date(F.col("report").getItem("fiscalDateEnding"))).filter(
        F.col("symbol").isNotNull() & ~is_blank(F.col("symbol")) & F.col("fiscal_date_ending").isNotNull()
    )
    chosen = rows.groupBy("symbol", "fiscal_date_ending", "report_type").agg(
        F.min_by("report", F.struct("fetched_at", "response_id", "idx")).alias("report")
    )
    numbers = F.filter(
        F.transform(
            F.filter(F.map_entries("report"), lambda e: ~e["key"].isin("fiscalDateEnding", "reportedCurrency")),
            lambda e: F.struct(
                clean_name_col(e["key"]).alias("metric_name"), coerce_decimal(e["value"]).alias("metric_value")
            ),
        ),
        lambda m: m["metric_value"].isNotNull(),
    )
    named = evaluate_once(
        chosen.select(
            "symbol",
            "fiscal_date_ending",
            "report_type",
            null_sentinel(F.col("report").getItem("reportedCurrency")).alias("reported_currency"),
            "report",
        ),
        numbers.alias("metrics"),
    )
    # Of several keys that clean to one name, the first in the document counts.
    names = F.col("metrics.metric_name")
    firsts = F.filter("metrics", lambda m, i: F.array_position(names, m["metric_name"]) == i + 1)
    metrics = F.when(F.size(F.array_distinct(names)) < F.size(names), firsts).otherwise(F.col("metrics"))
    return named.select(
        "symbol",
        "fiscal_date_ending",
        "report_type",
        "reported_currency",
        F.inline(metrics),
    ).select("*", run_time_col(run_time).alias("_loaded_at"))


# Indicator series and the curated column each fills.
INDICATOR_COLUMNS = {"CPI": "cpi_value", "INFLATION": "inflation_value", "RETAIL_SALES": "retail_sales_value"}


def economic_indicators(macro: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """CPI, inflation and retail sales aligned by date, each from its latest fetch."""
    obs = macro.filter(F.col("series").isin(*INDICATOR_COLUMNS)).select(
        "series", strict_date(F.col("obs_date")).alias("indicator_date"), "fetched_at", "value"
    ).filter(F.col("indicator_date").isNotNull())
    latest = obs.groupBy("series", "indicator_date").agg(
        F.max(F.struct("fetched_at", "value")).getField("value").alias("value")
    )
    typed = latest.withColumn("value", coerce_decimal(F.col("value")))
    return typed.groupBy("indicator_date").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(c) for s, c in INDICATOR_COLUMNS.items()],
    ).select("*", run_time_col(run_time).alias("_loaded_at"))


def fact_financial_metrics_annual(
    summaries: DataFrame, indicators: DataFrame, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Annual company measures with that calendar year's mean indicator values.

    The yearly indicator means have one row per calendar year, a size fixed
    by the calendar, so they are broadcast to the summary rows.
    """
    yearly = indicators.groupBy(F.year("indicator_date").alias("fiscal_year")).agg(
        mean(F.col("cpi_value")).alias("avg_cpi"),
        mean(F.col("inflation_value")).alias("avg_inflation"),
        mean(F.col("retail_sales_value")).alias("avg_retail_sales"),
    )
    return summaries.join(F.broadcast(yearly), "fiscal_year", "left").select(
        "company_symbol",
        "fiscal_year",
        F.col("annual_revenue").alias("total_revenue"),
        F.col("annual_net_income").alias("net_income"),
        F.col("avg_total_assets").alias("total_assets"),
        F.col("annual_operating_cash_flow").alias("operating_cash_flow"),
        "avg_cpi",
        "avg_inflation",
        "avg_retail_sales",
        run_time_col(run_time).alias("_processed_at"),
    )


def sector_annual_totals(dim: DataFrame, summaries: DataFrame) -> DataFrame:
    """Revenue and net income per sector, reporting currency and year; currencies kept apart."""
    joined = summaries.join(
        dim.select("company_symbol", "company_sector", "company_currency"), "company_symbol"
    )
    return joined.groupBy("company_sector", "company_currency", "fiscal_year").agg(
        F.count_distinct("company_symbol").alias("n_companies"),
        F.sum("annual_revenue").alias("total_revenue"),
        F.sum("annual_net_income").alias("total_net_income"),
    )


# Ranges of values in which peers are ranked by themselves; the arc tangent keeps their order.
_RANGES = 1000


def sector_peer_ranking(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each company-year's margin, return on assets and revenue growth, and its ranks in its sector and year.

    Ratios with a missing part or a divisor that is not above zero are null and have no
    rank; equal ratios share one. Companies without a sector are peers of each other. A rank is
    the number of peers in higher ranges of values plus the rank within the range, so a
    sector with most companies is ranked by many tasks.
    """
    group = ["company_sector", "fiscal_year"]
    key = ["company_symbol", "fiscal_year"]
    by_year = Window.partitionBy("company_symbol").orderBy("fiscal_year")
    previous = F.when(F.lag("fiscal_year").over(by_year) == F.col("fiscal_year") - 1, F.lag("total_revenue").over(by_year))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b.cast("double"))

    rows = fact.withColumn("_previous", previous).join(dim.select("company_symbol", "company_sector"), "company_symbol").select(
        *key,
        "company_sector",
        ratio(F.col("net_income"), F.col("total_revenue")).alias("net_margin"),
        ratio(F.col("net_income"), F.col("total_assets")).alias("return_on_assets"),
        (ratio(F.col("total_revenue"), F.col("_previous")) - 1).alias("revenue_growth"),
    )
    ratios = rows.columns[3:]
    long = rows.unpivot([*key, "company_sector"], ratios, "ratio", "value").filter("value IS NOT NULL")
    long = long.withColumn("range", F.floor(F.atan("value") * _RANGES))
    counts = long.groupBy("ratio", *group, "range").agg(F.count("*").alias("n"))
    downward = Window.partitionBy("ratio", *group).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    higher = counts.select(
        "ratio", F.col("fiscal_year").alias("_year"), F.col("company_sector").alias("_sector"), F.col("range").alias("_range"),
        F.coalesce(F.sum("n").over(downward), F.lit(0)).alias("higher"),
    )
    in_range = Window.partitionBy("ratio", *group, "range").orderBy(F.desc("value"))
    ranked = long.withColumn("place", F.rank().over(in_range)).withColumnRenamed("ratio", "_ratio").join(
        higher,
        (F.col("_ratio") == F.col("ratio")) & (F.col("fiscal_year") == F.col("_year"))
        & F.col("company_sector").eqNullSafe(F.col("_sector")) & (F.col("range") == F.col("_range")),
    )
    ranks = ranked.groupBy(*key).agg(
        *[F.max(F.when(F.col("ratio") == r, F.col("higher") + F.col("place"))).cast("int").alias(f"{r}_rank") for r in ratios]
    )
    peers = rows.groupBy(F.col("company_sector").alias("_sector"), F.col("fiscal_year").alias("_year")).agg(
        F.count("*").alias("n_peers")
    )
    same_group = F.col("company_sector").eqNullSafe(F.col("_sector")) & (F.col("fiscal_year") == F.col("_year"))
    return rows.join(peers, same_group).join(ranks, key, "left").select(
        *key, "company_sector", "n_peers", *[c for r in ratios for c in (r, f"{r}_rank")]
    )


# Reference SQL (DuckDB dialect) of the models whose result is fully fixed by
# the raw tables, used to test them.  A valid period is exact YYYY-MM-DD text
# naming a real day.
_VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match(fiscaldateending, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(fiscaldateending AS DATE) END"
)

ANNUAL_INCOME_SQL = f"""
SELECT symbol, CAST(year(d) AS INTEGER) AS fiscal_year,
       SUM(totalrevenue) AS annual_revenue, SUM(netincome) AS annual_net_income
FROM (SELECT *, {_VALID_DATE_SQL} AS d FROM income_statement) WHERE d IS NOT NULL
GROUP BY 1, 2
"""

ANNUAL_BALANCE_SQL = f"""
SELECT symbol, CAST(year(d) AS INTEGER) AS fiscal_year,
       CAST(SUM(totalassets) AS DOUBLE) / NULLIF(COUNT(totalassets), 0) AS avg_total_assets
FROM (SELECT *, {_VALID_DATE_SQL} AS d FROM balance_sheet) WHERE d IS NOT NULL
GROUP BY 1, 2
"""

ANNUAL_CASH_FLOW_SQL = f"""
SELECT symbol, CAST(year(d) AS INTEGER) AS fiscal_year,
       SUM(operatingcashflow) AS annual_operating_cash_flow
FROM (SELECT *, {_VALID_DATE_SQL} AS d FROM cash_flow) WHERE d IS NOT NULL
GROUP BY 1, 2
"""

ANNUAL_SUMMARIES_SQL = f"""
WITH i AS ({ANNUAL_INCOME_SQL}), b AS ({ANNUAL_BALANCE_SQL}), c AS ({ANNUAL_CASH_FLOW_SQL})
SELECT i.symbol AS company_symbol, i.fiscal_year, i.annual_revenue, i.annual_net_income,
       b.avg_total_assets, c.annual_operating_cash_flow
FROM i
JOIN (SELECT DISTINCT symbol FROM company_overview) co ON co.symbol = i.symbol
LEFT JOIN b ON b.symbol = i.symbol AND b.fiscal_year = i.fiscal_year
LEFT JOIN c ON c.symbol = i.symbol AND c.fiscal_year = i.fiscal_year
ORDER BY company_symbol, fiscal_year
"""

STAGE_COMPANIES_SQL = """
SELECT symbol, name, lower(replace(sector, ' ', '_')) AS sector,
       lower(replace(industry, ' ', '_')) AS industry, country, currency,
       CASE WHEN regexp_full_match(latestquarter, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(latestquarter AS DATE) END AS latest_quarter,
       marketcapitalization AS market_capitalization, eps, revenuettm AS revenue_ttm,
       _load_timestamp AS loaded_at
FROM company_overview
"""

SECTOR_ANNUAL_TOTALS_SQL = f"""
WITH s AS ({ANNUAL_SUMMARIES_SQL}),
d AS (
  SELECT symbol AS company_symbol, lower(replace(sector, ' ', '_')) AS company_sector,
         currency AS company_currency
  FROM company_overview
  WHERE coalesce(length(symbol) <= 50, true) AND coalesce(length(country) <= 50, true)
    AND coalesce(length(currency) <= 10, true) AND coalesce(length(name) <= 255, true)
    AND coalesce(length(sector) <= 255, true) AND coalesce(length(industry) <= 255, true)
)
SELECT company_sector, company_currency, fiscal_year, COUNT(DISTINCT s.company_symbol) AS n_companies,
       SUM(annual_revenue) AS total_revenue, SUM(annual_net_income) AS total_net_income
FROM s JOIN d USING (company_symbol)
GROUP BY 1, 2, 3
"""
