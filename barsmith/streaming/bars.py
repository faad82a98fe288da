"""Landed bars applied as a stream to the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsmith.plans.bar_store import upsert_bars


def upsert_bars_stream(stream: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of landed bars into the bar store ``table``; the newest version wins.

    ``checkpoint`` is the stream's checkpoint folder; it also names the
    micro-batches in the store's record of applied batches.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_bars(batch, table, batch_id=f"{checkpoint}#{batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
