"""Table repairs: white space, blanks, backfills, key lookups, code remaps, JSON keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import blank_to_null as _blank_to_null
from ledgerlake.functions import parse_object, trim_unicode
from ledgerlake.functions.values import JSON_OPTIONS
from ledgerlake.operators.screening import evaluate_once


def _text_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


def trim_strings(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """Strip outer Unicode white space from text columns other than the key."""
    cols = columns or _text_columns(df, key)
    return df.select(*key, *[trim_unicode(F.col(c)).alias(c) for c in cols])


def blank_to_null(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """Empty or all-white-space text becomes null in text columns other than the key."""
    cols = columns or _text_columns(df, key)
    return df.select(*key, *[_blank_to_null(F.col(c)).alias(c) for c in cols])


def backfill_column(df: DataFrame, column: str, value: Column, where: Column | None = None) -> DataFrame:
    """Set a column from an expression on rows matching ``where`` (all rows when omitted)."""
    cond = where if where is not None else F.lit(True)
    return df.withColumn(column, F.when(cond, value).otherwise(F.col(column)))


def backfill_reported_currency(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Missing income currencies filled from the company's profile currency."""
    profile = companies.select("symbol", F.col("currency").alias("_profile_currency"))
    joined = income.select("symbol", "fiscaldateending", "reportedcurrency").join(profile, "symbol", "left")
    filled = F.col("reportedcurrency").isNull() & F.col("_profile_currency").isNotNull()
    return joined.select(
        "symbol",
        "fiscaldateending",
        F.coalesce("reportedcurrency", "_profile_currency").alias("reportedcurrency"),
        filled.alias("filled"),
    )


def lookup_company_key(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Each income row's filer id (CIK) by symbol, flagging rows without a profile."""
    profile = companies.select("symbol", "cik", F.lit(True).alias("_has_profile"))
    joined = income.select("symbol", "fiscaldateending").join(profile, "symbol", "left")
    return joined.select("symbol", "fiscaldateending", "cik", F.col("_has_profile").isNull().alias("orphan"))


def remap_values(df: DataFrame, key: list[str], column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace codes through a mapping; unmapped codes and nulls stay as they are."""
    c = F.col(column)
    if not mapping:
        return df.select(*key, c, F.lit(False).alias("mapped"))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.coalesce(F.map_contains_key(lookup, c), F.lit(False))
    return df.select(*key, F.when(hit, lookup[c]).otherwise(c).alias(column), hit.alias("mapped"))


def rewrite_json_keys(
    df: DataFrame,
    column: str,
    rename: dict[str, str] | None = None,
    drop: list[str] | None = None,
    defaults: dict[str, str] | None = None,
) -> DataFrame:
    """Rename, drop and default top-level keys of a JSON-object text column.

    Values are kept as they are (parsed as variants, so nested values and
    numbers are untouched).  Text that is not one JSON object, and null, is
    returned unchanged.  Adds ``changed``.
    """
    rename, drop, defaults = rename or {}, drop or [], defaults or {}
    text = F.col(column)
    fields = F.map_entries(F.from_json(F.when(parse_object(text).isNotNull(), text), "map<string,variant>", JSON_OPTIONS))
    # Of a repeated key, the last value counts.
    last = F.filter(
        fields, lambda e, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda later: later["key"] == e["key"])
    )
    repeats = F.size(F.array_distinct(F.transform(fields, lambda e: e["key"]))) < F.size(fields)
    df = evaluate_once(df, F.map_from_entries(F.when(repeats, last).otherwise(fields)).alias("_object"))
    old = F.col("_object")

    def keep(k: Column) -> Column:
        cond = ~k.isin(*drop, *rename.keys()) if (drop or rename) else F.lit(True)
        for src, dst in rename.items():
            cond = cond & ~((k == F.lit(dst)) & F.map_contains_key(old, F.lit(src)))
        return cond

    parts = [F.map_filter(old, lambda k, _: keep(k))]
    for src, dst in rename.items():
        parts.append(
            F.when(
                F.map_contains_key(old, F.lit(src)), F.create_map(F.lit(dst), old[F.lit(src)])
            ).otherwise(F.create_map().cast("map<string,variant>"))
        )
    new = F.map_concat(*parts) if len(parts) > 1 else parts[0]
    for k, val in defaults.items():
        dflt = F.create_map(F.lit(k), F.lit(val).cast("variant"))
        new = F.when(F.map_contains_key(new, F.lit(k)), new).otherwise(F.map_concat(new, dflt))
    old_json = F.to_json(old)
    new_json = F.to_json(new)
    changed = F.coalesce(old_json != new_json, F.lit(False))
    others = [F.col(f"`{c}`") for c in df.columns if c not in (column, "_object")]
    return df.select(*others, F.when(changed, new_json).otherwise(text).alias(column), changed.alias("changed"))


# Reference SQL (DuckDB dialect) of the repairs fully fixed by the tables, used to test them.
BACKFILL_REPORTED_CURRENCY_SQL = """
SELECT i.symbol, i.fiscaldateending, coalesce(i.reportedcurrency, c.currency) AS reportedcurrency,
       i.reportedcurrency IS NULL AND c.currency IS NOT NULL AS filled
FROM income_statement i LEFT JOIN company_overview c ON c.symbol = i.symbol
"""

LOOKUP_COMPANY_KEY_SQL = """
SELECT i.symbol, i.fiscaldateending, c.cik, c.symbol IS NULL AS orphan
FROM income_statement i LEFT JOIN company_overview c ON c.symbol = i.symbol
"""
