"""Dropping lines that many documents share but for variable fields, by trees of line templates.

Lines fall into leaves of fixed depth: by number of tokens, then by the first few
or, in a second tree for lines that begin with a field, the last few.  These
tokens only choose the leaf; whether the rest of a line is a template is judged by
the rest.  Tokens with digits are variable fields.  So are, within a leaf, tokens
that few of its lines have in their place.  As a leaf may hold one template or
several, few is measured by several shares of the leaf's lines, and a template
must make up such a share itself; so prose whose lines happen to begin alike stays,
however large the corpus.  A line with its variable fields blanked is a template;
lines with a template that recurs across documents are boilerplate, and so are
lines that recur whole but for digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.llm.simhash import row_key
from barsmith.sources.tables import read_table

FIELD = "<*>"
# Shares of a leaf's lines that must have a token in its place for it to be fixed text, and that the template then makes up.
# Each gives a line one template.
SHARES = (0.02, 0.1, 0.5, 1.0)
# Tokens besides the leaf's that a template has at least.
FIXED = 2


def masked_lines(text: Column) -> Column:
    """The lines of a text, with single spaces between tokens and tokens with digits blanked."""
    spaced = F.when(text.rlike(r"[^\S\n ]|  "), F.regexp_replace(text, r"[^\S\n]+", " ")).otherwise(text)
    return F.split(F.when(spaced.rlike(r"\d"), F.regexp_replace(spaced, r"(?<!\S)[^\s\d]*+\d\S*", FIELD)).otherwise(spaced), "\n")


def recurring_lines(docs: DataFrame, depth: int, documents: int, constant: float) -> DataFrame:
    """``line``, the hash of each masked line that itself or whose template occurs in ``documents`` documents or more."""
    lines = docs.select(row_key().alias("doc"), "text").select("doc", F.explode(F.array_distinct(F.transform(masked_lines(F.col("text")), lambda x: F.trim(x)))).alias("masked")).where("masked <> ''")
    lines = lines.groupBy(F.xxhash64("masked").alias("line")).agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.first("masked").alias("masked"))
    tokens = F.split("masked", " ")
    size = F.size(tokens)
    leaf = [F.when(size >= depth + FIXED, F.xxhash64(F.lit(side), size, F.substring_index("masked", " ", side * depth))).alias(name) for side, name in ((1, "leading"), (-1, "trailing"))]
    distinct = materialize(lines.select("*", *leaf))
    whole = distinct.where((F.col("n") >= documents) & (F.size(F.filter(tokens, lambda x: x != FIELD)) >= constant * F.size(tokens))).select("line")

    sides = F.array(F.struct(F.lit(1).alias("begin"), F.col("trailing").alias("leaf")), F.struct(F.lit(1 + depth).alias("begin"), F.col("leading").alias("leaf")))
    leaves = distinct.where("leading is not null").select("line", "n", F.inline(sides))
    busy = leaves.groupBy("leaf").agg(F.sum("n").alias("in_leaf"), F.count("*").alias("kinds")).where((F.col("in_leaf") >= documents) & (F.col("kinds") > 1))
    # lines that others begin like need no second tree
    leaves = leaves.drop("n").join(busy.drop("kinds"), "leaf").groupBy("line").agg(F.max(F.struct("begin", "leaf", "in_leaf")).alias("x"))
    busy = distinct.join(leaves, "line").select("line", "n", "doc", tokens.alias("tokens"), "x.*")
    rest = F.slice("tokens", F.col("begin"), F.size("tokens") - depth)
    words = F.transform(rest, lambda token, place: F.when(token != FIELD, F.xxhash64("leaf", place, token)))
    busy = materialize(busy.select("line", "n", "doc", "in_leaf", (F.size("tokens") - depth).alias("size"), F.array_compact(words).alias("words")))
    seen = busy.select("n", "in_leaf", F.explode("words").alias("word")).groupBy("word").agg(F.sum("n").alias("seen"), F.first("in_leaf").alias("of")).where("seen > 1")
    common = seen.select("word", sum((F.col("seen") >= F.col("of") * share).cast("int") for share in SHARES).alias("level")).where("level > 0")
    # a template's name doesn't depend on the order in which its tokens arrive
    levels = range(1, len(SHARES) + 1)
    kept = busy.select("line", F.explode("words").alias("word")).join(common, "word").groupBy("line").agg(*[
        f(F.when(F.col("level") >= i, x)).alias(f"{name}{i}") for i in levels for f, x, name in ((F.bit_xor, F.col("word"), "template"), (F.count, F.lit(1), "stay"))])
    kept = kept.join(busy.drop("words"), "line")
    new = {i: F.lit(True) if i == 1 else ~F.col(f"template{i}").eqNullSafe(F.col(f"template{i - 1}")) for i in levels}
    named = F.array(*[F.when(new[i] & (F.col(f"stay{i}") >= F.greatest(F.lit(FIXED), F.col("size") * constant)),
                             F.struct(F.col(f"template{i}").alias("name"), (F.col("in_leaf") * SHARES[i - 1]).alias("least"))) for i in levels])
    templates = materialize(kept.select("line", "n", "doc", F.explode(F.array_compact(named)).alias("template")).select("line", "n", "doc", "template.*"))
    # each line names one of its documents, so that the lines of one document alone aren't taken for many
    often = templates.groupBy("name").agg(F.sum("n").alias("lines"), F.max("n").alias("most"), F.count_distinct("doc").alias("docs"), F.min("least").alias("least"))
    often = often.where((F.greatest("most", "docs") >= documents) & (F.col("lines") >= F.col("least")))
    return whole.union(templates.join(often, "name").select("line")).distinct()


def without_boilerplate(docs: DataFrame, depth: int = 3, documents: int = 3, constant: float = 0.5) -> DataFrame:
    """Drop from each text of ``docs(doc_id, text)`` the lines whose template recurs in ``documents`` documents.

    ``depth`` leading or trailing tokens choose a line's leaf; at least the share ``constant``
    of its other tokens must not be variable fields (of all tokens, if the line recurs whole).  Returns for every row ``doc_id,
    text`` (the lines that stay), ``n_lines`` and ``n_dropped``.  Blank lines stay;
    a null text stays null and has no lines.  A line counts once for each row of
    ``docs`` that holds it.  Other columns aren't read.
    """
    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    bad = recurring_lines(docs, depth, documents, constant)
    places = keyed.select("row_key", F.posexplode(masked_lines(F.col("text"))).alias("place", "masked")).select("row_key", "place", F.xxhash64(F.trim("masked")).alias("line"))
    dropped = places.join(bad, "line").groupBy("row_key").agg(F.collect_set("place").alias("dropped"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1), batch.column(2)):
                lines, gone = (text.as_py() or "").split("\n"), set(places.as_py() or ())
                kept = "\n".join(x for i, x in enumerate(lines) if i not in gone)
                rows.append((kept, len(lines), len(gone)) if text.is_valid else (None, 0, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64())))],
                                             ["doc_id", "text", "n_lines", "n_dropped"])

    found = keyed.join(dropped, "row_key", "left").select(F.col("doc_id").cast("long"), "text", "dropped")
    return found.mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All landed documents without the lines whose template recurs in three documents or more."""
    return without_boilerplate(read_table(spark, root, "documents", ["doc_id", "text"]))
