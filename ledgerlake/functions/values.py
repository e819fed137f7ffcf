"""Column expressions that type raw provider text: numbers, dates, JSON."""

from __future__ import annotations

import datetime as _dt
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import trim_unicode

DECIMAL = T.DecimalType(28, 6)

# Plain decimal notation: sign, digits with optional fraction or a fraction
# alone, optional exponent.  ASCII digits only.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ZERO = r"^[+-]?[0.]+[eE]"
_WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Strict JSON: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def coerce_decimal(c: Column) -> Column:
    """Text to decimal(28,6), or null when the text is not a plain number.

    Outer white space is ignored.  Rounding is half away from zero; values of
    magnitude 10^22 or more do not fit and give null.
    """
    t = F.btrim(c, F.lit(_WHITE_SPACE))
    # Zero with a large exponent does not cast, but is zero.
    zero = F.when(t.rlike(_ZERO), F.lit(0).cast(DECIMAL))
    return F.when(t.rlike(_NUMBER), F.coalesce(t.try_cast(DECIMAL), zero))


def strict_date(c: Column) -> Column:
    """Text to date when it is exactly YYYY-MM-DD naming a real day, else null."""
    return F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def corrected_date(c: Column) -> Column:
    """A misspelt date as YYYY-MM-DD text, or null when it names no real day.

    Year, month and day may lack zeros (2024-6-30) or dashes (20240630), and white space
    may stand around them.
    """
    parts = F.regexp_extract_all(
        F.regexp_replace(trim_unicode(c), r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),
        F.lit(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"),
        F.lit(0),
    )
    padded = F.transform(F.split(F.get(parts, F.lit(0)), "-"), lambda x: F.when(F.length(x) < 2, F.lpad(x, 2, "0")).otherwise(x))
    text = F.array_join(padded, "-")
    return F.when(strict_date(text).isNotNull(), text)


def parse_object(c: Column) -> Column:
    """Parse text holding one JSON object into map<string,string>.

    Null when the text is null, not valid JSON, or not an object, and when
    anything but white space follows the closing brace.  Nested values are
    kept as JSON text.
    """
    # The parser stops after the first value, so the text is put into an array with an
    # empty object after it: exactly these two elements come out of a single object.
    within = F.when(F.rtrim(c, F.lit(" \t\n\r")).endswith("}"), F.concat(F.lit("["), c, F.lit(",{}]")))
    parsed = F.from_json(within, T.ArrayType(T.MapType(T.StringType(), T.StringType())), JSON_OPTIONS)
    return F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (F.size(p[1]) == 0), p[0]))[0]


def parse_object_array(c: Column) -> Column:
    """Parse JSON text holding an array of objects into array<map<string,string>>.

    An element that is null or not an object becomes an empty map and keeps its place.
    """
    fields = T.MapType(T.StringType(), T.StringType())
    nothing = F.create_map().cast(fields)
    # An array with such an element is not parsed as a whole; then each element is parsed alone.
    each = F.transform(F.from_json(c, T.ArrayType(T.StringType()), JSON_OPTIONS), lambda x: F.from_json(x, fields, JSON_OPTIONS))
    elements = F.coalesce(F.from_json(c, T.ArrayType(fields), JSON_OPTIONS), each)
    return F.transform(elements, lambda x: F.coalesce(x, nothing))


def json_string_at(c: Column, path: str) -> Column:
    """The string at a JSON path that ends in a field name, or null when the text is not
    one valid JSON object or the path is missing, null or holds something other than a string."""
    parent, _, field = path.rpartition(".")
    around = F.get_json_object(F.when(parse_object(c).isNotNull(), c), parent)
    at = F.from_json(around, T.StructType([T.StructField(field, T.VariantType())]), JSON_OPTIONS)[field]
    return F.when(F.schema_of_variant(at) == "STRING", at.cast("string"))


def json_path_or_default(c: Column, path: str, default: str) -> Column:
    """String value at a JSON path, or a default when it is missing or not text."""
    return F.coalesce(json_string_at(c, path), F.lit(default))


def stable_id(run_id: Column | str, *parts: Column) -> Column:
    """Surrogate id from a run id and a row's natural key.

    Equal inputs give equal ids whatever the partitioning or retry; a
    different run id gives a different id.
    """
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    payload = F.to_json(F.array(rid.cast("string"), *[p.cast("string") for p in parts]))
    return F.sha2(payload, 256)


def timestamp_ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal, the same whatever the session or process time zone."""
    seconds = decimal.Decimal(value.second) + decimal.Decimal(value.microsecond) / 1_000_000
    return F.make_timestamp_ntz(
        F.lit(value.year), F.lit(value.month), F.lit(value.day), F.lit(value.hour), F.lit(value.minute),
        F.lit(seconds).cast("decimal(8,6)"),
    )


def hour_start(c: Column) -> Column:
    """A zone-less timestamp truncated to its hour, computed from its fields (no time-zone shift)."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps), rounded down."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("bigint")
