"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a job broadcasts to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when a count shows it has at most ``max_rows`` rows.

    The count runs one small job over the side alone.  A larger side is left
    to the planner, which shuffles both sides (sort-merge join), and adaptive
    execution may still broadcast it if the measured size turns out small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
