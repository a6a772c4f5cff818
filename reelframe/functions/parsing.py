"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that a delivery uses for a missing value (besides the empty
# text).  These are the default missing-value markers of common CSV tooling.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The text the link and rating shards write for a missing value.
BACKSLASH_N = "\\N"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a leading point), optional exponent.  Anything else is not a number.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c, tokens=MISSING_TOKENS, empty: bool = True) -> Column:
    """Null a cell whose whole text is empty or one of ``tokens``."""
    c = _col(c)
    bad = c.isin(list(tokens))
    if empty:
        bad = bad | (c == F.lit(""))
    return F.when(~bad, c)


def null_if_backslash_n(c) -> Column:
    """Null a cell whose whole text is ``\\N``."""
    c = _col(c)
    return F.when(c != F.lit(BACKSLASH_N), c)


def is_plain_decimal(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def parse_double(c) -> Column:
    """Text to double when the trimmed text is a plain decimal, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_integer(c, dtype: str = "int") -> Column:
    """Text to an integer type, keeping the integer part (truncated toward zero).

    Whole numbers are cast exactly; other plain decimals go through a double,
    whose cast truncates.  Unparsable or out-of-range text gives null.
    """
    t = F.trim(_col(c))
    return (F.when(t.rlike(PLAIN_INTEGER), t.try_cast(dtype))
            .when(t.rlike(PLAIN_DECIMAL), t.try_cast("double").try_cast(dtype)))


def split_tags(c, sep: str = ",") -> Column:
    """Split a joined tag list into exact pieces (no trimming, no case folding)."""
    import re
    return F.split(_col(c), re.escape(sep))


__all__ = ["MISSING_TOKENS", "BACKSLASH_N", "PLAIN_DECIMAL", "null_if_missing",
           "null_if_backslash_n", "is_plain_decimal", "parse_double", "parse_integer",
           "split_tags"]
