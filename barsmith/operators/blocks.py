"""Long series cut into blocks of rows, so that no task holds a whole series.

Statistics over a bounded number of earlier rows need only a block and the
few rows before it.  Each block therefore carries those rows along, marked as
not its own, and is worked on independently of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, row_index

# Rows of a block without those carried along.
BLOCK_ROWS = 4096


def in_blocks(df: DataFrame, before: int, keys: Sequence[str] = KEYS, ts: str = TS, size: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_block`` and ``_own``: every row once in its own block, and again in the next one if among the last ``before``.

    Rows are dealt out by series and block, so a series with a large share of
    all rows is spread over many tasks.
    """
    size = max(size, before)
    df = df.withColumn("_at", row_index(keys, ts))
    own = F.floor(F.col("_at") / size).cast("int")
    blocks = F.when(F.col("_at") % size >= size - before, F.array(own, own + 1)).otherwise(F.array(own))
    placed = df.select("*", F.posexplode(blocks).alias("_copy", "_block"))
    return placed.withColumn("_own", F.col("_copy") == 0).drop("_copy", "_at").repartition(*keys, "_block")
