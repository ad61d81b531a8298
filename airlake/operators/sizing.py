"""Broadcast only what a count has shown to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side shipped to every task by broadcast at most.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows; otherwise unchanged.

    The count runs one job over ``df`` (a lookup side: one row per key), so use
    it on aggregated or dimension data, never on the large side of a join.
    Beyond the limit the join shuffles and adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= limit else df
