"""Column expressions: built-in Spark functions composed for provider data."""

from ledgerlake.functions.text import (
    NULL_SENTINELS,
    blank_to_null,
    clean_name,
    clean_name_col,
    is_blank,
    normalize_label,
    normalize_symbol,
    null_sentinel,
    trim_unicode,
)
from ledgerlake.functions.values import (
    coerce_decimal,
    corrected_date,
    hour_start,
    json_path_or_default,
    json_string_at,
    parse_object,
    parse_object_array,
    seconds_between,
    stable_id,
    strict_date,
    timestamp_ntz_literal,
)

__all__ = [
    "NULL_SENTINELS", "blank_to_null", "clean_name", "clean_name_col", "is_blank",
    "normalize_label", "normalize_symbol", "null_sentinel", "trim_unicode",
    "coerce_decimal", "corrected_date", "json_path_or_default", "json_string_at", "parse_object",
    "parse_object_array", "stable_id", "strict_date", "hour_start", "seconds_between",
    "timestamp_ntz_literal",
]
