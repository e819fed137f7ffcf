"""Screening of landed provider responses.

Each response body is parsed once, on the executors, into a string map; the
large body text is dropped straight after so no shuffle carries it.  The
screening status says whether a document is usable or which provider failure
it is, checked in a fixed order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import normalize_symbol, parse_object, parse_object_array

STATUS_OK = "ok"
# Screening outcomes, in the order the rules are tested.
STATUSES = ("http_error", "malformed", "error", "information", "empty", "no_reports", STATUS_OK)

_META = ["response_id", "endpoint", "requested_symbol", "batch_id", "fetched_at", "landed_at", "http_status"]


def _is_statement(endpoint: Column) -> Column:
    return endpoint.isin(*S.STATEMENT_ENDPOINTS)


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    The columns come out of a one-row generator.  Catalyst does not push a
    filter on generator output below the generator, so a later filter such
    as ``status = 'ok'`` cannot copy an expensive expression (a JSON parse)
    into the scan-side filter and evaluate it again.  Filters on the input
    columns (the endpoint, the HTTP status) are still pushed to the scan.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def parse_responses(
    responses: DataFrame,
    *,
    keep_doc: bool = True,
    annual: bool = False,
    keep_body: bool = False,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Parse and screen every landed response row (copies are not removed).

    Adds ``status``; with ``keep_doc`` also ``doc`` (top-level map of the
    body) and ``reports`` (the parsed quarterlyReports of statement bodies);
    with ``annual`` also ``annual_reports``.  Screening itself only counts the
    quarterly array's elements, so status-only callers never parse reports.
    Each body is parsed once per row whatever filters follow.  Parsing costs
    far more than reading, and a file with few row groups is read by as few
    tasks, so the responses are dealt out to all tasks first.  With
    ``companies`` (one column ``symbol``) only statement documents of these
    are kept, and no other document's reports are parsed.
    """
    endpoint = F.col("endpoint")
    d = F.col("doc")
    doc = F.when(F.col("http_status") == 200, parse_object(F.col("body")))
    tasks = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = responses.select(*_META, "body").repartition(tasks, "response_id")
    parsed = evaluate_once(dealt, doc.alias("doc"))
    parsed = parsed if keep_body else parsed.drop("body")
    if companies is not None:
        parsed = parsed.join(companies, d.getItem("symbol") == F.col("symbol"), "left_semi")
    n_quarters = F.json_array_length(d.getItem("quarterlyReports"))
    status = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(d.isNull(), "malformed")
        .when(F.map_contains_key(d, "Error Message"), "error")
        .when(F.map_contains_key(d, "Information"), "information")
        .when(F.size(d) == 0, "empty")
        .when(_is_statement(endpoint) & F.coalesce(n_quarters <= 0, F.lit(True)), "no_reports")
        .otherwise(STATUS_OK)
    )
    if not keep_doc:
        return parsed.withColumn("status", status).drop("doc")
    statement_ok = _is_statement(endpoint) & (status == STATUS_OK)
    extra = [
        status.alias("status"),
        F.when(statement_ok, parse_object_array(d.getItem("quarterlyReports"))).alias("reports"),
    ]
    if annual:
        extra.append(F.when(statement_ok, parse_object_array(d.getItem("annualReports"))).alias("annual_reports"))
    return evaluate_once(parsed, *extra)


def screen_payloads(responses: DataFrame) -> DataFrame:
    """One row per distinct response with its screening status."""
    screened = parse_responses(responses, keep_doc=False)
    return screened.select("response_id", "endpoint", "requested_symbol", "status").dropDuplicates(
        ["response_id"]
    )


def usable(parsed: DataFrame, endpoints: Iterable[str] | None = None) -> DataFrame:
    """Rows of parsed responses that screened 'ok', optionally for some endpoints."""
    cond = F.col("status") == STATUS_OK
    if endpoints is not None:
        cond = cond & F.col("endpoint").isin(*list(endpoints))
    return parsed.filter(cond)


def payload_status_report(responses: DataFrame) -> DataFrame:
    """Per run, endpoint and status: distinct responses and distinct symbols."""
    screened = parse_responses(responses, keep_doc=False)
    return screened.groupBy("batch_id", "endpoint", "status").agg(
        F.count_distinct("response_id").alias("n_responses"),
        F.count_distinct(normalize_symbol(F.col("requested_symbol"))).alias("n_symbols"),
    )


def select_symbols(responses: DataFrame, symbols: DataFrame | list[str | None], symbol_col: str = "symbol") -> DataFrame:
    """Landed responses whose requested symbol is in the caller's list.

    Symbols compare trimmed and upper-cased; null entries match nothing.  The
    list may be a Python list or a one-column DataFrame; a DataFrame list is
    joined with a left-semi join, so its size is not bounded by the driver.
    """
    if isinstance(symbols, list):
        wanted = sorted({s.strip().upper() for s in symbols if s is not None})
        if not wanted:
            return responses.limit(0).dropDuplicates(["response_id"])
        picked = responses.filter(normalize_symbol(F.col("requested_symbol")).isin(*wanted))
    else:
        keys = (
            symbols.select(normalize_symbol(F.col(symbol_col)).alias("_sym"))
            .filter(F.col("_sym").isNotNull())
            .distinct()
        )
        picked = responses.join(
            keys, normalize_symbol(F.col("requested_symbol")) == F.col("_sym"), "left_semi"
        )
    return picked.dropDuplicates(["response_id"])


def dedupe_latest_response(responses: DataFrame) -> DataFrame:
    """Per endpoint and normalized symbol, the latest usable response.

    Latest means greatest fetched_at, then greatest response_id.  Uses a
    partial aggregate (max of a struct), so a symbol fetched far more often
    than others is combined map-side instead of landing in one task.
    """
    ok = usable(parse_responses(responses, keep_doc=False))
    return (
        ok.select(
            "endpoint",
            normalize_symbol(F.col("requested_symbol")).alias("symbol"),
            "response_id",
            "fetched_at",
        )
        .groupBy("endpoint", "symbol")
        .agg(
            F.max(F.struct("fetched_at", "response_id")).alias("latest"),
            F.count_distinct("response_id").alias("n_responses"),
        )
        .select(
            "endpoint",
            "symbol",
            F.col("latest.response_id").alias("response_id"),
            F.col("latest.fetched_at").alias("fetched_at"),
            "n_responses",
        )
    )
