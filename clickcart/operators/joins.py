"""Joins against dimension-like tables.

A dimension (categories, per-item statistics, a popularity prefix ...) is
broadcast only after a bounded row count proves it small; beyond the bound the
join is left to a shuffle join, where adaptive execution splits hot keys (one
item may hold a large share of all events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension shipped to every task. Narrow rows (a few longs and
# doubles), so this stays well under a hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when proven small."""
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
