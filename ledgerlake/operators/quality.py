"""Declarative data-quality checks and suites.

A check is a small spec (kind, column, arguments).  A suite runs a list of
checks over one table: schema checks read only the schema, and every row
check is folded into a single aggregate so the table is scanned once.  The
uniqueness check needs the counts of each value; it is a separate grouped
aggregate with map-side combining, so a value held by a third of the rows is
counted without gathering those rows in one task.

Each check gives ``check_name, column_name, success, element_count,
missing_count, unexpected_count``.  Rows of a value check consider non-null
values only; with nothing to consider a check passes.  A check on an absent
column fails without raising.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import stable_id, timestamp_ntz_literal

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("check_index", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
    ]
)

# Type families a column-type check accepts.
TYPE_FAMILIES = {
    "str": (T.StringType, T.CharType, T.VarcharType),
    "FLOAT": (T.DecimalType, T.FloatType, T.DoubleType),
    "int": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
}


@dataclass(frozen=True)
class Check:
    kind: str  # column_exists, column_type, not_null, unique, between, in_set
    column: str
    args: dict[str, Any] = field(default_factory=dict)
    mostly: float = 1.0


def column_exists(column: str) -> Check:
    return Check("column_exists", column)


def column_type(column: str, family: str) -> Check:
    return Check("column_type", column, {"family": family})


def not_null(column: str, mostly: float = 1.0) -> Check:
    return Check("not_null", column, mostly=mostly)


def unique(column: str, mostly: float = 1.0) -> Check:
    return Check("unique", column, mostly=mostly)


def between(column: str, min_value=None, max_value=None, mostly: float = 1.0) -> Check:
    return Check("between", column, {"min": min_value, "max": max_value}, mostly)


def in_set(column: str, values: list, mostly: float = 1.0) -> Check:
    return Check("in_set", column, {"values": list(values)}, mostly)


def _passes(considered: Column, unexpected: Column, mostly: float) -> Column:
    """True with nothing to consider, else when the conforming share reaches ``mostly``."""
    share = F.try_divide((considered - unexpected).cast("double"), considered.cast("double"))
    return F.coalesce(share >= F.lit(mostly), F.lit(True))


def _row_check_aggs(df: DataFrame, idx: int, chk: Check) -> list[Column]:
    """Aggregates of one row check: element, missing and unexpected counts."""
    c = F.col(f"`{chk.column}`")
    total = F.count(F.lit(1)).alias(f"e{idx}")
    missing = F.count_if(c.isNull()).alias(f"m{idx}")
    if chk.kind == "not_null":
        bad = F.count_if(c.isNull())
    elif chk.kind == "between":
        lo, hi = chk.args.get("min"), chk.args.get("max")
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (c < F.lit(lo))
        if hi is not None:
            cond = cond | (c > F.lit(hi))
        bad = F.count_if(c.isNotNull() & cond)
    elif chk.kind == "in_set":
        bad = F.count_if(c.isNotNull() & ~c.isin(*chk.args["values"]))
    else:
        raise ValueError(chk.kind)
    return [total, missing, bad.alias(f"u{idx}")]


def run_checks(df: DataFrame, checks: list[Check], suite: str | None = None) -> DataFrame:
    """Run checks over one table and return one result row per check, plus a suite row.

    Row checks share one aggregate pass; the uniqueness checks add one
    grouped aggregate each.  The result is small (one row per check).
    """
    spark = df.sparkSession
    present = set(df.columns)
    row_checks = [
        (i, c) for i, c in enumerate(checks, 1) if c.kind in ("not_null", "between", "in_set") and c.column in present
    ]
    unique_checks = [(i, c) for i, c in enumerate(checks, 1) if c.kind == "unique" and c.column in present]

    aggs: list[Column] = []
    for i, c in row_checks:
        aggs += _row_check_aggs(df, i, c)
    for i, c in unique_checks:
        col = F.col(f"`{c.column}`")
        per_value = df.groupBy(col.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        aggs_u = per_value.agg(
            F.sum("_n").alias(f"e{i}"),
            F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias(f"m{i}"),
            F.sum(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), F.col("_n"))).alias(f"u{i}"),
        )
        # Each value count is a one-row scalar subquery, folded into the shared pass.
        aggs += [F.max(aggs_u.select(f"{k}{i}").scalar()).alias(f"{k}{i}") for k in "emu"]
    stats = df.agg(*aggs) if aggs else spark.range(1).select(F.lit(1).alias("_one"))

    rows = []
    for i, chk in enumerate(checks, 1):
        name = chk.kind
        if chk.kind == "column_exists":
            rows.append(_schema_row(suite, i, name, chk.column, chk.column in present))
            continue
        if chk.kind == "column_type":
            ok = False
            if chk.column in present:
                ok = isinstance(df.schema[chk.column].dataType, TYPE_FAMILIES[chk.args["family"]])
            rows.append(_schema_row(suite, i, name, chk.column, ok))
            continue
        if chk.column not in present:
            rows.append(_schema_row(suite, i, name, chk.column, False))
            continue
        e = F.coalesce(F.col(f"e{i}").cast("bigint"), F.lit(0).cast("bigint"))
        m = F.coalesce(F.col(f"m{i}").cast("bigint"), F.lit(0).cast("bigint"))
        u = F.coalesce(F.col(f"u{i}").cast("bigint"), F.lit(0).cast("bigint"))
        considered = e if chk.kind == "not_null" else e - m
        rows.append(
            F.struct(
                F.lit(suite).cast("string").alias("suite"),
                F.lit(i).alias("check_index"),
                F.lit(name).alias("check_name"),
                F.lit(chk.column).alias("column_name"),
                _passes(considered, u, chk.mostly).alias("success"),
                e.alias("element_count"),
                m.alias("missing_count"),
                u.alias("unexpected_count"),
            )
        )
    suite_ok = F.lit(True)
    for r in rows:
        suite_ok = suite_ok & r.getField("success")
    summary = F.struct(
        F.lit(suite).cast("string").alias("suite"),
        F.lit(0).alias("check_index"),
        F.lit("suite").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        suite_ok.alias("success"),
        F.lit(None).cast("bigint").alias("element_count"),
        F.lit(None).cast("bigint").alias("missing_count"),
        F.lit(None).cast("bigint").alias("unexpected_count"),
    )
    return stats.select(F.inline(F.array(summary, *rows)))


def _schema_row(suite, i, name, column, ok: bool) -> Column:
    return F.struct(
        F.lit(suite).cast("string").alias("suite"),
        F.lit(i).alias("check_index"),
        F.lit(name).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.lit(ok).alias("success"),
        F.lit(None).cast("bigint").alias("element_count"),
        F.lit(None).cast("bigint").alias("missing_count"),
        F.lit(None).cast("bigint").alias("unexpected_count"),
    )


def single_check(df: DataFrame, chk: Check) -> DataFrame:
    """Result row of one check, without the suite columns."""
    return run_checks(df, [chk]).filter(F.col("check_index") == 1).drop("suite", "check_index")


# The three standard suites: raw profiles, raw income, and the staged companies.
def company_overview_suite() -> list[Check]:
    return [
        column_exists("symbol"),
        column_type("symbol", "str"),
        not_null("symbol"),
        unique("symbol"),
        column_exists("marketcapitalization"),
        between("marketcapitalization", 0, 10**15, mostly=0.95),
        in_set("currency", ["USD", "EUR", "GBP"], mostly=0.99),
    ]


def income_statement_suite() -> list[Check]:
    return [
        column_exists("symbol"),
        column_exists("fiscaldateending"),
        not_null("totalrevenue"),
        between("totalrevenue", 0, None, mostly=1.0),
    ]


def staged_company_suite() -> list[Check]:
    return [
        column_exists("symbol"),
        not_null("symbol"),
        column_type("market_capitalization", "FLOAT"),
        column_type("eps", "FLOAT"),
        column_type("revenue_ttm", "FLOAT"),
        in_set("currency", ["USD", "EUR", "CAD", "JPY"], mostly=1.0),
    ]


SUITES = {
    "company_overview_suite": company_overview_suite,
    "income_statement_suite": income_statement_suite,
    "staged_company_suite": staged_company_suite,
}


def validation_log_rows(
    results: DataFrame, batch_id: str | None, run_id: str, run_time: _dt.datetime
) -> DataFrame:
    """One validation-log row per suite from suite result rows.

    ``results`` holds at most a few rows per suite; they are gathered per
    suite into an ordered JSON array of check results.
    """
    batch = batch_id if batch_id is not None else "unknown_batch"
    per_check = F.struct(
        "check_index", "suite", "check_name", "column_name", "success", "element_count", "missing_count", "unexpected_count"
    )
    grouped = results.groupBy("suite").agg(
        F.max(F.when(F.col("check_index") == 0, F.col("success"))).alias("success"),
        F.sort_array(F.collect_list(F.when(F.col("check_index") > 0, per_check))).alias("checks"),
    )
    meta = json.dumps({"batch_id": batch, "run_id": run_id, "run_time": run_time.isoformat()})
    return grouped.select(
        stable_id(run_id, F.col("suite")).alias("validation_id"),
        F.lit(batch).alias("batch_id"),
        F.col("suite").alias("expectation_suite_name"),
        timestamp_ntz_literal(run_time).alias("validation_time"),
        F.col("success"),
        F.to_json(F.col("checks"), {"ignoreNullFields": "false"}).alias("results"),
        F.lit(meta).alias("meta"),
    )
