"""Pattern-lexicon polarity and subjectivity, the second text scorer beside valence scores.

The lexicon is a table ``(term, polarity, subjectivity, intensity)``:
polarity in [-1, 1], subjectivity in [0, 1], and an intensity that is 1 for
plain words and above or below 1 for intensifiers such as ``very``.  The
rules, on cleaned text split on white space:

1. A word in the lexicon is an assessment, unless it is an intensifier
   directly followed by another lexicon word: then it scales that word's
   polarity and subjectivity by its intensity instead.
2. A negation directly before an assessment (or before its intensifier)
   multiplies its polarity by -0.5.
3. Polarity is the mean of the assessments' polarities, clamped to [-1, 1];
   subjectivity the mean of their subjectivities, clamped to [0, 1].  Text
   with no assessment scores 0 and 0.

Tokens are exploded together with their neighbours and looked up by joins (the
lexicon is broadcast after a size check); those that the lexicon doesn't hold
are dropped where the text is read, and one aggregation per item gives the means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.sizing import broadcast_if_small
from barsmith.functions.text import clean_text
from barsmith.operators.text import NEGATE, with_neighbours

NEGATION_SCALAR = -0.5


def _negation(w: Column) -> Column:
    return F.coalesce(w.isin(*NEGATE) | w.endswith("n't"), F.lit(False))


def polarity_subjectivity(items: DataFrame, id_col: str, text: Column, lexicon: DataFrame,
                          clean: bool = True) -> DataFrame:
    """``polarity`` and ``subjectivity`` per item of ``items`` (0 and 0 for null or unmatched text)."""
    cleaned = clean_text(text) if clean else text
    words = F.filter(F.split(F.coalesce(cleaned, F.lit("")), " "), lambda t: F.length(t) > 0)
    toks = with_neighbours(items.select(id_col, words.alias("_words")), "_words")
    lex = broadcast_if_small(lexicon.select("term", "polarity", "subjectivity", "intensity"))

    def looked_up(df: DataFrame, word: str, *found: Column) -> DataFrame:
        return df.join(lex, F.col(word) == F.col("term"), "left").select(*df.columns, *found)

    # The first token stands for its text, also where no word is in the lexicon.
    df = looked_up(toks, "_w", F.col("polarity").alias("_pol"), F.col("subjectivity").alias("_sub"), F.col("intensity").alias("_int"))
    inlex = F.col("_pol").isNotNull()
    df = df.where(inlex | (F.col("_p") == 0))
    df = looked_up(df, "_w1", F.col("intensity").alias("_i1"))
    df = looked_up(df, "_n1", F.col("polarity").isNotNull().alias("_next_in"))
    is_modifier = (F.coalesce(F.col("_int"), F.lit(1.0)) != 1.0) & F.coalesce(F.col("_next_in"), F.lit(False))
    assessed = inlex & ~is_modifier
    factor = F.when(F.coalesce(F.col("_i1"), F.lit(1.0)) != 1.0, F.col("_i1")).otherwise(F.lit(1.0))
    modified = F.coalesce(F.col("_i1"), F.lit(1.0)) != 1.0
    negated = F.when(modified, _negation(F.col("_w2"))).otherwise(_negation(F.col("_w1")))
    pol = F.col("_pol") * factor * F.when(negated, F.lit(NEGATION_SCALAR)).otherwise(F.lit(1.0))
    sub = F.col("_sub") * factor
    out = df.groupBy(id_col).agg(F.avg(F.when(assessed, pol)).alias("_p"), F.avg(F.when(assessed, sub)).alias("_s"))

    # greatest and least skip nulls, so the clamp applies only to scored items.
    def clamp(c: str, lo: float) -> Column:
        return F.when(F.col(c).isNull(), F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(lo), c)))

    return out.select(id_col, clamp("_p", -1.0).alias("polarity"), clamp("_s", 0.0).alias("subjectivity"))
