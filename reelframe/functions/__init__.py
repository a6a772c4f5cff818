"""Column expressions used across the catalogue's jobs."""

from reelframe.functions.labels import (
    ALL_LABEL, CATEGORY_HIGH, CATEGORY_LOW, CATEGORY_NORMAL, PREFERRED_SERIES, TYPE_LABELS,
    band_of, one_decimal, parse_band, rating_bands, rating_category, thousands, type_label,
    type_of_label,
)
from reelframe.functions.parsing import (
    BACKSLASH_N, MISSING_TOKENS, PLAIN_DECIMAL, is_plain_decimal, null_if_backslash_n,
    null_if_missing, parse_double, parse_integer, split_tags,
)
from reelframe.functions.stats import exact_mean, exact_sum, exact_weighted_mean

__all__ = [
    "ALL_LABEL", "CATEGORY_HIGH", "CATEGORY_LOW", "CATEGORY_NORMAL", "PREFERRED_SERIES",
    "TYPE_LABELS", "band_of", "one_decimal", "parse_band", "rating_bands", "rating_category",
    "thousands", "type_label", "type_of_label", "BACKSLASH_N", "MISSING_TOKENS", "PLAIN_DECIMAL",
    "is_plain_decimal", "null_if_backslash_n", "null_if_missing", "parse_double",
    "parse_integer", "split_tags", "exact_mean", "exact_sum", "exact_weighted_mean",
]
