"""Reusable DataFrame operators built from Spark's own relational operators."""

from reelframe.operators.histogram import histogram
from reelframe.operators.ranking import (
    best_by_key, first_by_key, first_n_flag, order_by_total, share_of_total, top_k,
    top_k_per_group,
)
from reelframe.operators.sequence import ordered_sequence

__all__ = ["histogram", "best_by_key", "first_by_key", "first_n_flag",
           "order_by_total", "share_of_total", "top_k", "top_k_per_group", "ordered_sequence",
           ]
