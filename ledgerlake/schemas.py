"""Table specifications of the reporting warehouse.

Every table the job reads or writes is declared here once: its columns and
types, its key and the text-length limits its loader enforces.  Readers
project onto these schemas instead of inferring types from the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DECIMAL = T.DecimalType(28, 6)
TS = T.TimestampNTZType()

ENDPOINT_OVERVIEW = "OVERVIEW"
ENDPOINT_INCOME = "INCOME_STATEMENT"
ENDPOINT_BALANCE = "BALANCE_SHEET"
ENDPOINT_CASH_FLOW = "CASH_FLOW"
STATEMENT_ENDPOINTS = (ENDPOINT_INCOME, ENDPOINT_BALANCE, ENDPOINT_CASH_FLOW)
ENDPOINTS = (ENDPOINT_OVERVIEW, *STATEMENT_ENDPOINTS)

# Landed provider responses, as the landing table stores them.
LANDED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_symbol", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("fetched_at", TS),
        T.StructField("landed_at", TS),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# What loads keep about the response behind each row.
ORIGIN = ("response_id", "batch_id", "fetched_at")

# The 52 field names of a company-profile document, exactly as the provider
# sends them, in document order.
PROFILE_DOCUMENT_FIELDS = [
    "Symbol", "AssetType", "Name", "Description", "CIK", "Exchange", "Currency",
    "Country", "Sector", "Industry", "Address", "OfficialSite", "FiscalYearEnd",
    "LatestQuarter", "MarketCapitalization", "EBITDA", "PERatio", "PEGRatio",
    "BookValue", "DividendPerShare", "DividendYield", "EPS", "RevenuePerShareTTM",
    "ProfitMargin", "OperatingMarginTTM", "ReturnOnAssetsTTM", "ReturnOnEquityTTM",
    "RevenueTTM", "GrossProfitTTM", "DilutedEPSTTM", "QuarterlyEarningsGrowthYOY",
    "QuarterlyRevenueGrowthYOY", "AnalystTargetPrice", "AnalystRatingStrongBuy",
    "AnalystRatingBuy", "AnalystRatingHold", "AnalystRatingSell",
    "AnalystRatingStrongSell", "TrailingPE", "ForwardPE", "PriceToSalesRatioTTM",
    "PriceToBookRatio", "EVToRevenue", "EVToEBITDA", "Beta", "52WeekHigh",
    "52WeekLow", "50DayMovingAverage", "200DayMovingAverage", "SharesOutstanding",
    "DividendDate", "ExDividendDate",
]

# Raw profile table: text columns, then the numeric profile fields, then dates,
# in the table's column order.
PROFILE_TEXT_COLUMNS = [
    "symbol", "assettype", "name", "description", "cik", "exchange", "currency",
    "country", "sector", "industry", "address", "officialsite", "fiscalyearend",
    "latestquarter",
]
PROFILE_NUMERIC_COLUMNS = [
    "marketcapitalization", "ebitda", "peratio", "pegratio", "bookvalue",
    "dividendpershare", "dividendyield", "eps", "revenuepersharettm", "profitmargin",
    "operatingmarginttm", "returnonassetsttm", "returnonequityttm", "revenuettm",
    "grossprofitttm", "dilutedepsttm", "quarterlyearningsgrowthyoy",
    "quarterlyrevenuegrowthyoy", "analysttargetprice", "trailingpe", "forwardpe",
    "pricetosalesratiottm", "pricetobookratio", "evtorevenue", "evtoebitda",
    "analystratingstrongbuy", "analystratingbuy", "analystratinghold",
    "analystratingsell", "analystratingstrongsell", "beta", "_52weekhigh",
    "_52weeklow", "_50daymovingaverage", "_200daymovingaverage", "sharesoutstanding",
]
PROFILE_DATE_COLUMNS = ["dividenddate", "exdividenddate"]
PROFILE_COLUMNS = PROFILE_TEXT_COLUMNS + PROFILE_NUMERIC_COLUMNS + PROFILE_DATE_COLUMNS

# The 25 measures of the raw income table, in column order.
INCOME_MEASURES = [
    "grossprofit", "totalrevenue", "costofrevenue", "costofgoodsandservicessold",
    "operatingincome", "sellinggeneralandadministrative", "researchanddevelopment",
    "operatingexpenses", "investmentincomenet", "netinterestincome",
    "othernonoperatingincome", "incomebeforetax", "incometaxexpense",
    "interestanddebtexpense", "netincomefromcontinuingoperations",
    "comprehensiveincomenetoftax", "ebit", "ebitda", "netincome",
    "nontaxableinterestincome", "interestincome", "interestexpense", "depreciation",
    "noninterestincome", "depreciationandamortization",
]

STATEMENT_TEXT_COLUMNS = ["symbol", "fiscaldateending", "reportedcurrency"]


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, key, and the text limits its loader enforces."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    layer: str = "raw_data"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def load_schema(self) -> T.StructType:
        """The columns of a keyed load's partitions: the table's, and where each row came from."""
        return T.StructType([*self.schema.fields, *[LANDED_RESPONSES[c] for c in ORIGIN]])


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


COMPANY_OVERVIEW = TableSpec(
    "company_overview",
    _struct(
        [(c, T.StringType()) for c in PROFILE_TEXT_COLUMNS]
        + [(c, DECIMAL) for c in PROFILE_NUMERIC_COLUMNS]
        + [(c, T.DateType()) for c in PROFILE_DATE_COLUMNS]
        + [("_load_timestamp", TS)]
    ),
    key=("symbol",),
    # Column length limits of the raw profile table.
    max_lengths={
        "symbol": 50, "assettype": 255, "cik": 50, "exchange": 50, "currency": 10,
        "country": 50, "sector": 255, "industry": 255, "fiscalyearend": 50,
        "latestquarter": 50,
    },
)

INCOME_STATEMENT = TableSpec(
    "income_statement",
    _struct(
        [(c, T.StringType()) for c in STATEMENT_TEXT_COLUMNS]
        + [(c, DECIMAL) for c in INCOME_MEASURES]
        + [("_load_timestamp", TS)]
    ),
    key=("symbol", "fiscaldateending"),
    max_lengths={"symbol": 50, "fiscaldateending": 50, "reportedcurrency": 10},
)

BALANCE_SHEET = TableSpec(
    "balance_sheet",
    _struct(
        [(c, T.StringType()) for c in STATEMENT_TEXT_COLUMNS]
        + [("totalassets", DECIMAL), ("curren_cash", DECIMAL), ("_load_timestamp", TS)]
    ),
    key=("symbol", "fiscaldateending"),
    max_lengths={"symbol": 50, "fiscaldateending": 50, "reportedcurrency": 10},
)

CASH_FLOW = TableSpec(
    "cash_flow",
    _struct(
        [(c, T.StringType()) for c in STATEMENT_TEXT_COLUMNS]
        + [
            ("operatingcashflow", DECIMAL),
            ("cashflowfrom_investment", DECIMAL),
            ("_load_timestamp", TS),
        ]
    ),
    key=("symbol", "fiscaldateending"),
    max_lengths={"symbol": 50, "fiscaldateending": 50, "reportedcurrency": 10},
)

RAW_TABLES = {t.name: t for t in (COMPANY_OVERVIEW, INCOME_STATEMENT, BALANCE_SHEET, CASH_FLOW)}

# Statement endpoints, the raw table each loads, and which report keys
# (after name cleaning) fill which raw column.
STATEMENT_LOADS = {
    ENDPOINT_INCOME: (INCOME_STATEMENT, {m: m for m in INCOME_MEASURES}),
    ENDPOINT_BALANCE: (
        BALANCE_SHEET,
        {"totalassets": "totalassets", "cashandcashequivalentsatcarryingvalue": "curren_cash"},
    ),
    ENDPOINT_CASH_FLOW: (
        CASH_FLOW,
        {"operatingcashflow": "operatingcashflow", "cashflowfrominvestment": "cashflowfrom_investment"},
    ),
}

REPORT_TYPES = {
    ENDPOINT_INCOME: "income_statement",
    ENDPOINT_BALANCE: "balance_sheet",
    ENDPOINT_CASH_FLOW: "cash_flow",
}

VALIDATION_RESULTS = TableSpec(
    "validation_results",
    _struct(
        [
            ("validation_id", T.StringType()), ("batch_id", T.StringType()),
            ("expectation_suite_name", T.StringType()), ("validation_time", TS),
            ("success", T.BooleanType()), ("results", T.StringType()), ("meta", T.StringType()),
        ]
    ),
    key=("validation_id",),
    layer="data_quality",
)

DATA_QUARANTINE = TableSpec(
    "data_quarantine",
    _struct(
        [
            ("quarantine_id", T.StringType()), ("table_name", T.StringType()),
            ("record_id", T.StringType()), ("data_content", T.StringType()),
            ("reason", T.StringType()), ("quarantine_time", TS),
        ]
    ),
    key=("quarantine_id",),
    layer="data_quality",
)

CURATED_COMPANIES = TableSpec(
    "companies",
    _struct(
        [
            ("symbol", T.StringType()), ("name", T.StringType()), ("sector", T.StringType()),
            ("industry", T.StringType()), ("country", T.StringType()),
            ("currency", T.StringType()), ("latest_quarter", T.DateType()),
            ("market_capitalization", DECIMAL), ("_loaded_at", TS),
        ]
    ),
    key=("symbol",),
    max_lengths={"symbol": 50, "name": 255, "sector": 255, "industry": 255, "country": 50, "currency": 10},
    layer="curated_data",
)

FINANCIAL_REPORTS_ANNUAL = TableSpec(
    "financial_reports_annual",
    _struct(
        [
            ("symbol", T.StringType()), ("fiscal_date_ending", T.DateType()),
            ("report_type", T.StringType()), ("reported_currency", T.StringType()),
            ("metric_name", T.StringType()), ("metric_value", DECIMAL), ("_loaded_at", TS),
        ]
    ),
    key=("symbol", "fiscal_date_ending", "report_type", "metric_name"),
    layer="curated_data",
)

ECONOMIC_INDICATORS = TableSpec(
    "economic_indicators",
    _struct(
        [
            ("indicator_date", T.DateType()), ("cpi_value", DECIMAL),
            ("inflation_value", DECIMAL), ("retail_sales_value", DECIMAL), ("_loaded_at", TS),
        ]
    ),
    key=("indicator_date",),
    layer="curated_data",
)

FACT_FINANCIAL_METRICS_ANNUAL = TableSpec(
    "fact_financial_metrics_annual",
    _struct(
        [
            ("company_symbol", T.StringType()), ("fiscal_year", T.IntegerType()),
            ("total_revenue", T.DecimalType(38, 6)), ("net_income", T.DecimalType(38, 6)),
            ("total_assets", T.DoubleType()), ("operating_cash_flow", T.DecimalType(38, 6)),
            ("avg_cpi", T.DoubleType()), ("avg_inflation", T.DoubleType()),
            ("avg_retail_sales", T.DoubleType()), ("_processed_at", TS),
        ]
    ),
    key=("company_symbol", "fiscal_year"),
    layer="analytics",
)

DIM_COMPANIES = TableSpec(
    "dim_companies",
    _struct(
        [
            ("company_symbol", T.StringType()), ("company_name", T.StringType()),
            ("company_sector", T.StringType()), ("company_industry", T.StringType()),
            ("company_country", T.StringType()), ("company_currency", T.StringType()),
            ("_processed_at", TS),
        ]
    ),
    key=("company_symbol",),
    layer="analytics",
)

DIM_DATE = TableSpec(
    "dim_date",
    _struct(
        [
            ("date_key", T.DateType()), ("year", T.IntegerType()), ("quarter", T.IntegerType()),
            ("month", T.IntegerType()), ("day", T.IntegerType()), ("_processed_at", TS),
        ]
    ),
    key=("date_key",),
    layer="analytics",
)

ANNUAL_SUMMARIES = TableSpec(
    "annual_summaries",
    _struct(
        [
            ("company_symbol", T.StringType()), ("fiscal_year", T.IntegerType()),
            ("annual_revenue", T.DecimalType(38, 6)), ("annual_net_income", T.DecimalType(38, 6)),
            ("avg_total_assets", T.DoubleType()), ("annual_operating_cash_flow", T.DecimalType(38, 6)),
        ]
    ),
    key=("company_symbol", "fiscal_year"),
    layer="analytics",
)

# The twelve tables of the four warehouse layers. The annual summary comes besides, as a report.
WAREHOUSE_TABLES = [
    COMPANY_OVERVIEW, INCOME_STATEMENT, BALANCE_SHEET, CASH_FLOW,
    VALIDATION_RESULTS, DATA_QUARANTINE,
    CURATED_COMPANIES, FINANCIAL_REPORTS_ANNUAL, ECONOMIC_INDICATORS,
    FACT_FINANCIAL_METRICS_ANNUAL, DIM_COMPANIES, DIM_DATE,
]
