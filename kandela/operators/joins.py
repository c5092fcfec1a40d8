"""Join helpers that broadcast a side only after checking its size.

Two checks are used. ``checked_broadcast`` counts rows first; it suits sides that are
materialised or cheap to count (the index, checkpointed coefficients). ``join_measured``
leaves the decision to adaptive execution: the small side is computed once as a shuffle
stage, its measured size decides between a broadcast and a shuffle join (with skewed
partitions split), and nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension table may have and still be broadcast: per-symbol and per-date
# tables stay far below this, while anything larger falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Return ``(side, row_count)``: the side wrapped in a broadcast hint when it has at
    most ``max_rows`` rows, else unchanged so that Spark plans a shuffle join (with
    adaptive skew-join splitting). The count runs one small job on that side alone.
    """
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n


def join_measured(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join with the strategy chosen at runtime from the small side's measured size."""
    return big.join(small, on, how)
