"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as often as documents may
repeat.  A document's virtual finish time is the number of words its source has
sent by then, divided by the source's target.  Sent in order of finish times,
all sources progress at their target shares; the mix ends at the total budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.sources.tables import read_table

# Parts of a source's queue, and of the common time axis, that are summed side by side.
PARTS = 4096


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0))


def source_targets(sized: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source, source_size, target`` for each source of ``sized(source, size)``.

    Sources take ``weights`` in turn, by code point, null last, and share the sum
    of all sizes by them.  No target exceeds ``most`` times its source's size;
    what is cut off goes to the others by weight.  As sources reach their limit
    in order of limit over weight, sums in this order give the final share.
    """
    if most < 1 or min(weights) <= 0:
        raise ValueError("weights must be positive and documents used at least once")
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"))
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").cast("binary").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    shares = sources.withColumn("share", rest / F.sum("weight").over(later))
    # the first source that stays under its limit sets the share per weight for itself and all later ones
    share = F.min(F.when(F.col("share") * F.col("weight") <= limit, F.struct((limit / F.col("weight")).alias("at"), "share"))).over(Window.partitionBy())
    return shares.select("source", "source_size", F.least(limit.cast("double"), share["share"] * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """Say for each row of ``docs(doc_id, source, text)`` how many of its words the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``.  ``size`` is
    the number of words parted by ASCII white space; null texts count 0.
    ``taken`` is ``size`` times the number of passes, at most ``most``.  The order
    within a source is a hash of ``seed`` and the id, so that reruns agree; rows
    that share id and size are interchangeable, and null ids count as one id.
    Documents without words take part with 0.  Other columns aren't read.
    """
    sized = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size")))
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "name")
    # equal parts of the hash range hold about equally many documents, whatever a source's size
    queued = sized.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id")).withColumn("part", F.pmod("ticket", F.lit(PARTS)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = queued.groupBy("source", "part").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    parts = parts.join(targets, parts["source"].eqNullSafe(targets["name"])).select(
        "name", F.col("part").alias("section"), "before", "source_size", "target")
    within = Window.partitionBy("source", "part").orderBy("ticket", "doc_id", "size")
    sent = queued.withColumn("place", F.row_number().over(within)).withColumn("sent", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    sent = sent.join(parts, sent["source"].eqNullSafe(parts["name"]) & (sent["part"] == parts["section"])).withColumn("sent", F.col("before") + F.col("sent"))

    # all sources reach their targets at time 1, so equal slices of time hold about equally many words
    turns = sent.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    turns = turns.withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("target")).withColumn("slice", F.floor(F.col("finish") * PARTS))
    slices = turns.groupBy("slice").agg(F.sum("size").alias("words"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("words").over(Window.partitionBy()) / most  # every document queued ``most`` times
    slices = slices.select("slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("until"), budget.alias("budget"))
    line = Window.partitionBy("slice").orderBy("finish", "ticket", "place", "turn").rowsBetween(Window.unboundedPreceding, 0)
    served = turns.withColumn("so_far", F.sum("size").over(line)).join(slices, "slice")
    served = served.withColumn("served", F.when(F.col("until") + F.col("so_far") <= F.col("budget"), F.col("size")).otherwise(0))
    result = ["doc_id", "source", "size", "source_size", "target"]
    taken = served.groupBy(*result, "part", "place").agg(F.sum("served").alias("taken")).select(*result, "taken")
    return taken.union(sent.where("size = 0").select(*result, F.lit(0).cast("long")))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, source, text, ...)``, unchanged, each as often as the mix takes it.

    Rows that share id, source and size are interchangeable.  A null id or source is one of its own.
    """
    named = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"),
             F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("no_name")]
    same = ["id", "no_id", "name", "no_name", "words"]
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("words"))
    passes = mix(docs).select(*named, F.col("size").alias("words"), "taken").withColumn("nth", nth).where("taken > 0")
    passes = passes.select(*same, "nth", F.expr("sequence(1, cast(taken div words as int))").alias("passes"))
    # whole rows are kept in one column, so that theirs can have any names
    rows = docs.select(F.struct("*").alias("row"), *named, word_count().alias("words")).withColumn("nth", nth)
    return rows.join(passes, [*same, "nth"]).select("row", F.explode("passes")).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All landed documents mixed at source weights 5, 2, 1 in turn, each used up to three times."""
    return mix(read_table(spark, root, "documents", ["doc_id", "source", "text"])).drop("source")
