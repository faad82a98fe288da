"""Whole-phrase matching of a term table against texts, by equi-join.

A text is split into alternating runs of word and non-word characters.  A
term bounded by non-word characters (or the text ends) that starts and ends
with word characters matches exactly a contiguous sequence of whole runs
starting and ending on word runs, so candidates are run sequences of the
term lengths and the match is a join on the lower-cased string.  Terms
with leading or trailing separators (``^MKT``) keep them as edge checks
against the neighbouring separator runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.sizing import broadcast_if_small

RUNS = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"
IS_WORD = r"^[\p{L}\p{N}_]"


def decompose_terms(terms: DataFrame, key: str, term: str) -> DataFrame:
    """Term runs: optional leading separator, word-bounded core (and its run count), optional trailing separator."""
    runs = F.regexp_extract_all(F.lower(F.col(term)), F.lit(RUNS), 0)
    t = terms.select(key, runs.alias("_r"))
    n = F.size("_r")
    lead_sep = F.when(~F.col("_r")[0].rlike(IS_WORD), F.col("_r")[0])
    trail_sep = F.when((n > 1) & ~F.element_at("_r", -1).rlike(IS_WORD), F.element_at("_r", -1))
    t = t.select(key, "_r", lead_sep.alias("lead_sep"), trail_sep.alias("trail_sep"))
    start = F.when(F.col("lead_sep").isNotNull(), 2).otherwise(1)
    length = F.size("_r") - (start - 1) - F.when(F.col("trail_sep").isNotNull(), 1).otherwise(0)
    core = F.slice("_r", start, length)
    return (t.where(length > 0)
            .select(key, F.array_join(core, "").alias("cand"), length.alias("m"), "lead_sep", "trail_sep")
            .distinct())


def match_phrases(docs: DataFrame, id_col: str, text_col: str, terms: DataFrame, key: str = "symbol",
                  term: str = "term") -> DataFrame:
    """Distinct ``(key, id_col)`` pairs where a term occurs in the text as a whole phrase, ignoring case."""
    t = decompose_terms(terms, key, term)
    max_m = t.agg(F.max("m")).first()[0] or 0
    runs = docs.select(id_col, F.posexplode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(RUNS), 0))
                       .alias("i", "run"))
    w = Window.partitionBy(id_col).orderBy("i")
    nexts = {f"_n{k}": F.lead("run", k).over(w) for k in range(1, max_m + 1)}
    runs = runs.select("*", F.lag("run", 1).over(w).alias("prev"), F.max("i").over(Window.partitionBy(id_col))
                       .alias("last"), *[c.alias(n) for n, c in nexts.items()])
    cands = []
    for m in range(1, max_m + 1, 2):
        parts = [F.col("run")] + [F.col(f"_n{k}") for k in range(1, m)]
        after = F.col(f"_n{m}") if m <= max_m else F.lit(None).cast("string")
        cands.append(F.struct(F.lit(m).alias("m"), F.concat(*parts).alias("cand"), after.alias("next")))
    exploded = (runs.where(F.col("run").rlike(IS_WORD))
                .select(id_col, "i", "prev", "last", F.explode(F.array(*cands)).alias("_c"))
                .select(id_col, "i", "prev", "last", "_c.m", "_c.cand", "_c.next")
                .where(F.col("cand").isNotNull()))
    j = exploded.join(broadcast_if_small(t), ["cand", "m"], "inner")
    lead_ok = (F.col("lead_sep").isNull() | (F.col("prev").isNotNull() & F.col("prev").endswith(F.col("lead_sep")) & (
        (F.length("prev") > F.length("lead_sep")) | (F.col("i") == 1))))
    end_i = F.col("i") + F.col("m")
    trail_ok = (F.col("trail_sep").isNull() | (F.col("next").isNotNull() & F.col("next").startswith(F.col("trail_sep"))
                                                & ((F.length("next") > F.length("trail_sep")) | (end_i == F.col("last")))))
    return j.where(lead_ok & trail_ok).select(key, id_col).distinct()
