"""Prepare a training corpus: drop toxic, repeated and benchmark texts, mix the sources and write token ids.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes each result to the shared folder before the next stage reads it, so a
stopped run loses one stage at most.

Null and empty texts count as texts without words.  Repeated rows are near copies
of each other, so one stays.  Rows with null ids or sources are treated like any others.
Empty tables pass through.  Columns may have any names beside ``doc_id, text, source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm import decontamination, mixing, simhash, tokens, toxicity
from barsmith.llm.common import materialize
from barsmith.sources.tables import read_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier rejects; it learns from the labels that aren't held out."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits at most."""
    return simhash.one_of_each(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents of which a twentieth or more stands in benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def at_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all to three times."""
    return mixing.mixed(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token ids to files and report each document's place in them, as read back."""
    return tokens.round_trip(docs)


STAGES = [
    ("toxicity", without_toxic_texts),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_texts),
    ("mixing", at_target_weights),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang", "source", "n_chars"])
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
