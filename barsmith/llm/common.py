"""What the operators share: stored intermediates and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """The URI of a folder not used before, under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage: what reads the result neither recomputes it nor depends
    on the executors that made it.
    """
    path = new_folder(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node that it is linked to.

    Alternates two star contractions: each node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour, until every link leads
    to a root.  The rounds grow with the logarithm of the longest chain.  A
    hub's neighbours stay separate rows, so no group is gathered in one task.
    Returns ``node, root`` for all nodes but the roots.  An empty input gives an empty result.
    ``max_rounds`` raises an error instead of running on; nothing is cut off.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before, rounds = None, 0
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x"))
        links = materialize(small.select("x.*").where("node <> root").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return links
        before, rounds = now, rounds + 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
