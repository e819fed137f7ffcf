"""Column expressions over text: name cleaning, labels, sentinels, white space."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the provider sends for a missing field, matched as whole values.
NULL_SENTINELS = ("None", "-")

# Java regex class for any character with the Unicode White_Space property.
_WS = r"\p{IsWhite_Space}"


def clean_name(name: str) -> str:
    """Clean one field name: space to '_', drop '.', lower-case, '_' before a leading digit."""
    out = name.replace(" ", "_").replace(".", "").lower()
    if out[:1].isascii() and out[:1].isdigit():
        out = "_" + out
    return out


def clean_name_col(c: Column) -> Column:
    """Column form of :func:`clean_name`; cleaning a clean name changes nothing."""
    lowered = F.lower(F.translate(F.replace(c, F.lit(" "), F.lit("_")), ".", ""))
    first = F.substring(lowered, 1, 1)
    return F.when((first >= "0") & (first <= "9"), F.concat(F.lit("_"), lowered)).otherwise(lowered)


def normalize_label(c: Column) -> Column:
    """Each space to '_', then lower-case; no trimming, punctuation kept."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("_")))


def null_sentinel(c: Column) -> Column:
    """A whole value equal to a missing-value marker becomes null."""
    return F.when(~c.isin(*NULL_SENTINELS), c)


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column) -> Column:
    """True for '' or text made only of Unicode white space; null for null."""
    return c.rlike(f"^{_WS}*$")


def blank_to_null(c: Column) -> Column:
    return F.when(~is_blank(c), c)


def normalize_symbol(c: Column) -> Column:
    """Requested symbols compare after trimming outer white space and upper-casing."""
    return F.upper(trim_unicode(c))


def py_normalize_symbol(s: str | None) -> str | None:
    if s is None:
        return None
    return re.sub(r"^\s+|\s+$", "", s).upper()
