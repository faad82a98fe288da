"""Conversations as token trees: turns that several conversations begin with are stored and computed once.

Conversations with equal first turns share these turns' tokens.  The tree is
laid out depth-first, so that what a conversation adds follows in one piece.
Each piece knows the position of its first token in its own conversation, and
which stretches before it hold its earlier turns; with these as attention
mask, training on the layout equals training on each conversation alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.sources.tables import read_table

# Marks before a turn's role, before its text and after it.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without ``<|``, which begins all marks; ``unescape`` restores it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_tokenizer(text: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    return tokenizer


def chained(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name each by all turns up to it.

    ``conv_id, depth, node, role, text``.  Equal ``node`` means equal roles and texts
    from the first turn on.  Rows are read in order, one by one, so a
    conversation's length doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, depth, node = object(), 0, b""
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))):
                last, depth, node = (conv, depth + 1, node) if conv == last else (conv, 0, b"")
                role, text = role.encode(), text.encode()
                node = hashlib.blake2b(node + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
                rows.append((depth, node))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), batch.column(1), batch.column(2)],
                                             ["conv_id", "depth", "node", "role", "text"])

    empty = F.lit("")
    whole = turns.select(F.col("conv_id").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"), "turn")
    ordered = whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, depth long, node binary, role string, text string")


def encoded(nodes: DataFrame, tokenizer: str) -> DataFrame:
    """Add to each turn its formatted ``ids``, and where its text begins and ends in them if it is to be learnt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer)
        for batch in batches:
            roles, texts = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            parts = [x for r, t in zip(roles, texts) for x in (ROLE + escape(r) + TEXT, escape(t), END)]
            ids = [x.ids for x in encode.encode_batch_fast(parts, add_special_tokens=False)]
            whole = [ids[i] + ids[i + 1] + ids[i + 2] for i in range(0, len(ids), 3)]
            learn = [(len(ids[3 * i]), len(ids[3 * i]) + len(ids[3 * i + 1])) if r == "assistant" else (0, 0) for i, r in enumerate(roles)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(whole, pa.list_(pa.int32())), *(pa.array([x[i] for x in learn], pa.int32()) for i in (0, 1))],
                                             ["node", "branch", "depth", "ids", "learn_from", "learn_to"])

    return nodes.select("node", "branch", "depth", "role", "text").mapInArrow(
        run, "node binary, branch long, depth long, ids array<int>, learn_from int, learn_to int")


def laid_out(nodes: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each turn in the order of ``branch, depth``."""
    ranged = nodes.select("node", "branch", "depth", F.size("ids").alias("size")).repartitionByRange("branch", "depth")
    ranged = materialize(ranged.withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("part").agg(F.sum("size").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("branch", "depth").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("until", F.sum("size").over(within)).join(parts, "part")
    return placed.select("node", "branch", "depth", "size", (F.col("offset") + F.col("until") - F.col("size")).alias("start"))


def token_tree(turns: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``turns(conv_id, turn, role, text)`` into a tree of tokens.

    ``tokenizer`` is the text of a byte-level tokenizer file.  Turns are ordered by
    ``turn``, then role and text; null roles and texts are empty; repeated rows
    are turns of their own.  Other columns aren't read.

    Returns the tree, a row for each distinct turn, and the paths through it.
    Tree: ``node, branch, depth, ids, learn_from, learn_to`` (the ids under the
    loss mask: an assistant's text), ``start`` (place in the depth-first layout),
    ``position`` (of the first id in its conversation) and ``attends``, stretches
    ``first, last`` of the layout with the earlier turns; within a turn attention is causal.
    Paths: ``conv_id, depth, node``.
    """
    named = materialize(chained(turns))
    # conversations in the order of their nodes' names: those that begin alike are neighbours at every depth
    paths = named.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("depth", F.substring("node", 1, 8).alias("name")))), lambda x: x["name"]).alias("path"))
    ranked = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", F.monotonically_increasing_id().alias("rank")))
    paths = named.select("conv_id", "depth", "node").join(ranked, named["conv_id"].eqNullSafe(ranked["conv_id"])).select(named["conv_id"], "depth", "node", "rank")
    paths = materialize(paths)
    owners = paths.groupBy("node").agg(F.min_by(F.struct("rank", "conv_id"), "rank").alias("owner")).select("node", F.col("owner.rank").alias("branch"), F.col("owner.conv_id").alias("from"))
    own = named.join(owners, (named["node"] == owners["node"]) & named["conv_id"].eqNullSafe(owners["from"])).select(named["node"], "branch", "depth", "role", "text")
    ids = materialize(encoded(own, tokenizer))
    places = materialize(laid_out(ids))

    earlier = Window.partitionBy("rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    walk = paths.join(places.drop("depth"), "node").withColumn("position", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    shared = walk.where("branch <> rank").groupBy("rank", "branch").agg(F.min("start").alias("first"), F.max(F.col("start") + F.col("size")).alias("last"))
    shared = shared.groupBy("rank").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("before")).withColumnRenamed("rank", "branch")
    positions = walk.where("branch = rank").select("node", "branch", "start", "position", F.min("start").over(Window.partitionBy("branch")).alias("begin"))
    none = F.array().cast("array<struct<first:long,last:long>>")
    own_part = F.when(F.col("start") > F.col("begin"), F.array(F.struct(F.col("begin").alias("first"), F.col("start").alias("last")))).otherwise(none)
    masks = positions.join(shared, "branch", "left").select("node", "start", "position", F.concat(F.coalesce("before", none), own_part).alias("attends"))
    return ids.join(masks, "node"), paths.select("conv_id", "depth", "node")


def read_back(tree: DataFrame, paths: DataFrame, tokenizer: str) -> DataFrame:
    """Restore every conversation from the tree's tokens and sum it up.

    ``conv_id, n_turns, turns_sha256`` (role and text, each with a line feed
    after it), ``loss_chars, loss_sha256`` (all text under the loss mask, unescaped) and ``formatted_chars``.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_tokenizer(tokenizer)
        for batch in batches:
            ids, low, high = (batch.column(i).to_pylist() for i in (1, 2, 3))
            whole = decode.decode_batch(ids, skip_special_tokens=False)
            learnt = decode.decode_batch([x[a:b] for x, a, b in zip(ids, low, high)], skip_special_tokens=False)
            turns = [TURN.fullmatch(x).groups() for x in whole]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([unescape(t[i]) for t in turns], pa.string()) for i in (0, 1)), pa.array(map(unescape, learnt), pa.string()), pa.array(map(len, whole), pa.int64())],
                                             ["node", "role", "text", "learnt", "chars"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state = None

        def out(rows: list[list]) -> pa.RecordBatch:
            rows = [(c, n, a.hexdigest(), k, b.hexdigest(), f) for c, n, a, k, b, f in rows]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

        for batch in batches:
            done = []
            for conv, role, text, learnt, chars in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))):
                if state is None or state[0] != conv:
                    done += [state] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[2].update(f"{role}\n{text}\n".encode())
                state[4].update(learnt.encode())
                state[1], state[3], state[5] = state[1] + 1, state[3] + len(learnt), state[5] + chars
            yield out(done)
        if state:
            yield out([state])

    turns = tree.select("node", "ids", "learn_from", "learn_to").mapInArrow(decoded, "node binary, role string, text string, learnt string, chars long")
    rows = paths.join(turns, "node").select("conv_id", "depth", "role", "text", "learnt", "chars")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Merge ``turns`` into a token tree and sum up each conversation as read back from it.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    tree, paths = token_tree(turns, tokenizer)
    return read_back(materialize(tree), paths, tokenizer)


def landed_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All landed turns: ``conv_id, turn, role, text``."""
    return read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"])
