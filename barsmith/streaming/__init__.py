"""Structured Streaming jobs that keep stored tables current as rows land.

Each job is a ``foreachBatch`` sink: every micro-batch is merged into a
partitioned Parquet table with a commutative, idempotent winner pick, and
the merge is recorded under the stream's checkpoint identity.  A restart
from the checkpoint replays at most the uncommitted batch, which the record
skips or the merge absorbs, so nothing is lost or counted twice.  The state
lives in the tables, not in executor memory, so late rows are never dropped.
"""
