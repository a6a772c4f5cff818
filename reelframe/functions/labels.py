"""Display labels, rating categories, bands and number formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the two headline title types; other types show as is.
TYPE_LABELS = {"movie": "Películas", "tvSeries": "Series"}
ALL_LABEL = "Todos"

# Episode rating categories: high from 7.0, normal from 4.0 to 6.9, low otherwise.
CATEGORY_HIGH, CATEGORY_NORMAL, CATEGORY_LOW = "Alto", "Normal", "Bajo"

# Preferred default series on the episodes page, in order.
PREFERRED_SERIES = ("Game of Thrones", "Breaking Bad")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_bands() -> list[tuple[str, Decimal, Decimal]]:
    """The nine rating bands: '1.0 - 2.0', then '2.1 - 3.0' up to '9.1 - 10.0'.

    Bounds are inclusive and literal, so a rating of 7.05 falls in no band.
    """
    bands = [("1.0 - 2.0", Decimal("1.0"), Decimal("2.0"))]
    for lo in range(2, 10):
        low, high = Decimal(lo) + Decimal("0.1"), Decimal(lo + 1)
        bands.append((f"{low} - {high}.0", low, Decimal(f"{high}.0")))
    return bands


def parse_band(band: str) -> tuple[float, float]:
    """'7.1 - 8.0' -> (7.1, 8.0); raises ValueError on other text."""
    parts = [p.strip() for p in band.split(" - ")]
    if len(parts) != 2:
        raise ValueError(f"a band reads 'low - high', got {band!r}")
    lo, hi = float(parts[0]), float(parts[1])
    if lo > hi:
        raise ValueError(f"band {band!r} has its bounds reversed")
    return lo, hi


def band_of(rating) -> Column:
    """Label of the band holding ``rating`` or null when it is in none."""
    r = _col(rating)
    expr = None
    for label, lo, hi in rating_bands():
        cond = (r >= F.lit(float(lo))) & (r <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def type_label(title_type, labels: dict | None = None) -> Column:
    """Display label of a title type; unknown types show their own text."""
    labels = TYPE_LABELS if labels is None else labels
    t = _col(title_type)
    expr = None
    for code, label in labels.items():
        cond = t == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return t if expr is None else expr.otherwise(t)


def type_of_label(label, labels: dict | None = None, all_label: str = ALL_LABEL) -> Column:
    """A display label back to its title type; the 'all' label gives null.

    Labels that are not display labels are type texts already and pass through.
    """
    labels = TYPE_LABELS if labels is None else labels
    lab = _col(label)
    expr = F.when(lab == F.lit(all_label), F.lit(None).cast("string"))
    for code, text in labels.items():
        expr = expr.when(lab == F.lit(text), F.lit(code))
    return expr.otherwise(lab)


def rating_category(rating, high: str = CATEGORY_HIGH, normal: str = CATEGORY_NORMAL,
                    low: str = CATEGORY_LOW) -> Column:
    """'Alto' from 7.0, 'Normal' from 4.0 to 6.9, otherwise 'Bajo' (6.95 is low)."""
    r = _col(rating)
    return (F.when(r >= F.lit(7.0), F.lit(high))
            .when((r >= F.lit(4.0)) & (r <= F.lit(6.9)), F.lit(normal))
            .otherwise(F.lit(low)))


def one_decimal(value) -> Column:
    """A double to one decimal, rounded from its exact binary value, halves to even.

    ``format_number`` rounds that way (7.25 -> 7.2, 6.95 -> 7.0); its grouping
    commas are removed.
    """
    return F.regexp_replace(F.format_number(_col(value), 1), ",", "")


def thousands(value, missing: str = "unknown") -> Column:
    """An integer with comma thousands separators, or ``missing`` when null."""
    v = _col(value)
    return F.coalesce(F.format_number(v, 0), F.lit(missing))


__all__ = ["TYPE_LABELS", "ALL_LABEL", "CATEGORY_HIGH", "CATEGORY_NORMAL", "CATEGORY_LOW",
           "PREFERRED_SERIES", "rating_bands", "parse_band", "band_of", "type_label", "type_of_label",
           "rating_category", "one_decimal", "thousands"]
