"""Text cleaning and tolerant number parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that CSV batches use for a missing value; a field equal to one of
# them is read as null.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  No thousands separators, units, NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Install labels such as 10,000+ or 2.5M after upper-casing and stripping
# '+' and ','.
INSTALLS_SUFFIX_PATTERN = r"^([0-9]+(\.[0-9]+)?)([KMB])?$"
INSTALLS_MULTIPLIERS = {"K": 1_000.0, "M": 1_000_000.0, "B": 1_000_000_000.0}

_LONG_LIMIT = 9.223372036854775e18


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_tokens_to_null(col) -> Column:
    """Null when the value equals one of ``NULL_TOKENS`` exactly."""
    c = _c(col)
    return F.when(~c.isin(NULL_TOKENS), c)


def strip_ws(col) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def strict_decimal(col) -> Column:
    """Trimmed text read as a plain decimal number, else null."""
    s = strip_ws(col)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def truncate_to_long(col) -> Column:
    """Truncate a double toward zero; null when it does not fit a bigint."""
    c = _c(col)
    return F.when(F.abs(c) < F.lit(_LONG_LIMIT), c.cast("long"))


def installs_or_zero(col) -> Column:
    """Install label read as a plain number with ',' and '+' removed; else 0."""
    cleaned = F.translate(_c(col), ",+", "")
    return F.coalesce(truncate_to_long(strict_decimal(cleaned)), F.lit(0).cast("long"))


def price_or_zero(col) -> Column:
    """Price text with '$' removed read as a plain number; else 0.0."""
    cleaned = F.translate(_c(col), "$", "")
    return F.coalesce(strict_decimal(cleaned), F.lit(0.0))


def normalize_installs(col) -> Column:
    """Install label (``10,000+``, ``2.5M``, ``over 5 000``) as a whole number.

    Digits with an optional fraction and a K/M/B suffix are scaled in double
    precision and truncated; any other text keeps the concatenation of its
    digit runs; text without digits (``Varies``) and null give null.
    """
    s = F.translate(F.upper(strip_ws(col)), "+,", "")
    number = F.regexp_extract(s, INSTALLS_SUFFIX_PATTERN, 1).cast("double")
    suffix = F.regexp_extract(s, INSTALLS_SUFFIX_PATTERN, 3)
    multiplier = (
        F.when(suffix == "K", F.lit(INSTALLS_MULTIPLIERS["K"]))
        .when(suffix == "M", F.lit(INSTALLS_MULTIPLIERS["M"]))
        .when(suffix == "B", F.lit(INSTALLS_MULTIPLIERS["B"]))
        .otherwise(F.lit(1.0))
    )
    digits = F.regexp_replace(s, r"[^0-9]", "")
    return (
        F.when(s.rlike(INSTALLS_SUFFIX_PATTERN), truncate_to_long(number * multiplier))
        .when(digits != "", digits.try_cast("long"))
    )


def blank_to_null(col) -> Column:
    """Null for empty or white-space-only text."""
    c = _c(col)
    return F.when(strip_ws(c) != "", c)
