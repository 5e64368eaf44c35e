"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.  Callers project the side to the
# join key and the few columns they need first, so this bounds the broadcast to tens of MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is known to be at most ``max_rows``.

    ``rows`` passes a count that is already known (for example from a write); otherwise the
    side is counted, which is cheap for the small tables this is meant for.  Larger sides are
    returned unchanged and joined by shuffle, where adaptive execution still handles skew.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
