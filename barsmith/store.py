"""Stored tables: Parquet folders in the shared store, written and read by name.

A stored table named ``n`` is the Parquet folder ``tables/n`` under the
shared folder the cluster names in ``spark.checkpoint.dir`` (a name holding
``/`` is taken as a folder itself).  Tables are addressed by path rather than
through a catalog, so any later job or session finds them.  A write returns
the table read back, which also cuts the lineage of the job.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir

MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists", "overwrite": "overwrite",
         "errorifexists": "errorifexists", "ignore": "ignore"}


def table_location(spark: SparkSession, name: str) -> str:
    if "/" in name:
        return name
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}"


def name_for(root: str, name: str, fresh: bool = False) -> str:
    """The stored table ``name`` of the landed folder ``root``, so that jobs over other folders leave it alone.

    With ``fresh``, a name that no other run has.
    """
    if "/" in name:
        return name
    return f"{name}-{uuid.uuid4().hex if fresh else hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def read_stored(spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_location(spark, name))


def write_table(df: DataFrame, name: str, mode: str = "replace", partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as stored table ``name`` and return the stored table.

    ``mode`` is ``replace``, ``append`` or ``fail``.  Rows are sorted within
    each output file by ``sort_within`` so that range reads prune row groups.
    """
    spark = df.sparkSession
    out = df
    if partition_by:  # large partitions are split over several tasks, small ones share one
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode(MODES[mode]).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_location(spark, name))
    return read_stored(spark, name)


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        read_stored(spark, name).schema
        return True
    except AnalysisException:
        return False


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a stored table."""
    fields = read_stored(spark, name).schema.fields
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in fields], "col_name string, data_type string")


def within_range(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Rows of ``df`` between optional inclusive time bounds; an ``end`` that is a date covers its whole day."""
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        if isinstance(end, str) and len(end) == 10:
            df = df.where(F.col(ts) < F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp_ntz"))
        else:
            df = df.where(F.col(ts) <= F.lit(end).cast("timestamp_ntz"))
    return df


def scan_time_range(spark: SparkSession, name: str, start=None, end=None, ts: str = "ts",
                    where: dict[str, Sequence] | None = None) -> DataFrame:
    """Rows of a stored table between optional inclusive time bounds, with the values that ``where`` lists.

    The bounds are typed, so the filter reaches the scan.
    """
    df = within_range(read_stored(spark, name), start, end, ts)
    for c, values in (where or {}).items():
        df = df.where(F.col(c).isin(list(values)))
    return df


def run_query(spark: SparkSession, sql: str, tables: Sequence[str] | Mapping[str, str] = (), args: dict | None = None) -> DataFrame:
    """Run the reading statement ``sql`` with named parameters (``:name`` markers bound from ``args``) over stored tables.

    ``tables`` lists stored tables, or names them for use in the statement.  They
    are temporary views, and statements that don't read are refused, so none can change a table.
    """
    if not re.match(r"(?:\s|--[^\n]*\n|/\*.*?\*/)*(?:\(|(?:select|with|from|values|table)\b)", sql, re.IGNORECASE | re.DOTALL):
        raise ValueError("only reading statements can be run")
    for name, stored in (tables.items() if isinstance(tables, Mapping) else zip(tables, tables)):
        read_stored(spark, stored).createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def read_together(spark: SparkSession, tables: Mapping[str, str], columns: Mapping[str, str], given: Mapping[str, tuple[str, Column]] | None = None,
                  start: str | None = None, end: str | None = None, ts: str = "ts") -> DataFrame:
    """Rows of several stored tables, whose columns changed over time, as one table.

    ``tables`` names the stored tables and ``columns`` the result's columns with their types; those that a
    table lacks are null there.  ``given`` makes a column from an older one: ``{new: (old, expression)}``.
    The time range, as in ``scan_time_range``, is applied to each table where it is read.  ``table_name`` comes first.
    """
    parts = []
    for name, stored in tables.items():
        df = read_stored(spark, stored)
        made = {new: how for new, (old, how) in (given or {}).items() if new not in df.columns and old in df.columns}
        df = within_range(df.withColumns(made), start, end, ts)
        parts.append(df.select(F.lit(name).alias("table_name"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]))
    return reduce(DataFrame.unionByName, parts)


def count_stored(spark: SparkSession, name: str, condition: str | None = None) -> int:
    """Rows of stored table ``name``, optionally only those meeting the SQL ``condition``."""
    df = read_stored(spark, name)
    return (df.where(condition) if condition else df).count()


# ``state`` is ``begun``, later also ``done``, which is the greater word.
REPLACEMENT_SCHEMA = "staged STRING, state STRING"
BATCH_LOG_SCHEMA = "batch_id STRING, rows BIGINT, applied_at TIMESTAMP_NTZ"


def batch_log(spark: SparkSession, name: str) -> DataFrame:
    """The record of batches merged into stored table ``name``."""
    return read_stored(spark, f"{table_location(spark, name)}/_batches", BATCH_LOG_SCHEMA)


def record_batch(spark: SparkSession, name: str, batch_id: str, rows: int, mode: str = "append") -> None:
    (spark.createDataFrame([(batch_id, rows)], "batch_id string, rows bigint")
     .select("batch_id", "rows", F.localtimestamp().alias("applied_at"))
     .coalesce(1).write.mode(MODES[mode]).parquet(f"{table_location(spark, name)}/_batches"))


def merge_latest(rows: DataFrame, name: str, schema: str, key: Sequence[str], order: Sequence[Column],
                 partition_by: Sequence[str], batch_id: str | None = None) -> bool:
    """Merge ``rows`` into partitioned stored table ``name``: per ``key``, the row first in ``order`` wins.

    Only partitions that ``rows`` touch are read and rewritten (dynamic
    partition overwrite).  The winner pick is commutative, associative and
    idempotent, so applying a batch twice, in pieces or in any order gives the
    same table.  The new content of the touched partitions is first written
    aside and noted; if a run stops while it replaces them, the next merge
    finishes the replacement from there.  With ``batch_id`` the merge is
    recorded beside the table and a recorded batch is skipped.  ``schema`` is
    the table's DDL schema, partition columns last.  Returns whether the batch
    was applied.
    """
    spark = rows.sparkSession
    finish_replacements(spark, name, schema, partition_by)
    if batch_id is not None and batch_log(spark, name).where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return False
    target = read_stored(spark, name, schema)
    columns = target.columns
    touched = rows.select(*partition_by).distinct()
    places = touched.collect()  # one row for each partition that the batch touches
    if not places:
        return False
    stored = target
    for c in partition_by:  # literal values prune the scan's folders
        values = {r[c] for r in places}
        stored = stored.where(F.col(c).isin(*(values - {None})) | (F.col(c).isNull() if None in values else F.lit(False)))
    stored = stored.join(touched, list(partition_by), "left_semi")
    both = rows.select(*columns).unionByName(stored)
    # The exchange hashes the whole key (time included), so one hot symbol
    # spreads over many tasks instead of landing in one.
    w = Window.partitionBy(*key).orderBy(*order)
    merged = both.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).select(*columns)
    staged = uuid.uuid4().hex
    merged.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *key).write.parquet(
        f"{table_location(spark, name)}/_staged/{staged}")
    _note_replacement(spark, name, staged, "begun")
    finish_replacements(spark, name, schema, partition_by)
    if batch_id is not None:
        record_batch(spark, name, batch_id, rows.count())
    return True


def _note_replacement(spark: SparkSession, name: str, staged: str, state: str) -> None:
    (spark.createDataFrame([(staged, state)], REPLACEMENT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{table_location(spark, name)}/_replacements"))


def finish_replacements(spark: SparkSession, name: str, schema: str, partition_by: Sequence[str]) -> None:
    """Put staged partitions of table ``name`` in place whose replacement was begun but isn't noted as done."""
    place = table_location(spark, name)
    try:
        notes = spark.read.schema(REPLACEMENT_SCHEMA).parquet(f"{place}/_replacements")
    except AnalysisException:  # nothing was merged yet
        return
    for r in notes.groupBy("staged").agg(F.max("state").alias("state")).where("state = 'begun'").collect():
        (spark.read.schema(schema).parquet(f"{place}/_staged/{r.staged}").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(place))
        _note_replacement(spark, name, r.staged, "done")


def create_keyed_table(spark: SparkSession, name: str, schema: str, partition_by: Sequence[str]) -> None:
    """Create stored table ``name`` and its batch record empty, partitioned by ``partition_by``, unless they exist."""
    (spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by)
     .parquet(table_location(spark, name)))
    spark.createDataFrame([], BATCH_LOG_SCHEMA).write.mode("ignore").parquet(f"{table_location(spark, name)}/_batches")
