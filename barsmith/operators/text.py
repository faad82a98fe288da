"""Text operators: symbol mentions, keyword hits, lexicon overlay and valence scoring.

Matching is an equi-join, not a regex per term: each text yields its
candidate substrings (``symbol_candidates``), which are exploded and joined
with a dictionary table.  The dictionary is broadcast only after a size
check.  Valence scoring explodes cleaned tokens together with their
neighbours and keeps those that the lexicon holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.sizing import broadcast_if_small
from barsmith.functions.text import SYMBOL_CHARS, clean_text, symbol_candidates, symbol_runs
from barsmith.functions.windows import round_half_even
from barsmith.operators.phrases import match_phrases

# The rule-based valence scorer's word lists and constants (Hutto and Gilbert,
# 2014): booster increment, negation scalar, negation words, degree adverbs
# with their increments, and idioms with their replacement valences.
B_INCR = 0.293
B_DECR = -0.293
N_SCALAR = -0.74
NEGATE = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
)
BOOSTERS = {
    "absolutely": B_INCR, "amazingly": B_INCR, "awfully": B_INCR, "completely": B_INCR,
    "considerably": B_INCR, "decidedly": B_INCR, "deeply": B_INCR, "effing": B_INCR,
    "enormously": B_INCR, "entirely": B_INCR, "especially": B_INCR, "exceptionally": B_INCR,
    "extremely": B_INCR, "fabulously": B_INCR, "flipping": B_INCR, "flippin": B_INCR,
    "fricking": B_INCR, "frickin": B_INCR, "frigging": B_INCR, "friggin": B_INCR,
    "fully": B_INCR, "fucking": B_INCR, "greatly": B_INCR, "hella": B_INCR,
    "highly": B_INCR, "hugely": B_INCR, "incredibly": B_INCR, "intensely": B_INCR,
    "majorly": B_INCR, "more": B_INCR, "most": B_INCR, "particularly": B_INCR,
    "purely": B_INCR, "quite": B_INCR, "really": B_INCR, "remarkably": B_INCR,
    "so": B_INCR, "substantially": B_INCR, "thoroughly": B_INCR, "totally": B_INCR,
    "tremendously": B_INCR, "uber": B_INCR, "unbelievably": B_INCR, "unusually": B_INCR,
    "utterly": B_INCR, "very": B_INCR,
    "almost": B_DECR, "barely": B_DECR, "hardly": B_DECR, "just enough": B_DECR,
    "kind of": B_DECR, "kinda": B_DECR, "kindof": B_DECR, "kind-of": B_DECR,
    "less": B_DECR, "little": B_DECR, "marginally": B_DECR, "occasionally": B_DECR,
    "partly": B_DECR, "scarcely": B_DECR, "slightly": B_DECR, "somewhat": B_DECR,
    "sort of": B_DECR, "sorta": B_DECR, "sortof": B_DECR, "sort-of": B_DECR,
}
IDIOMS = {
    "the shit": 3, "the bomb": 3, "bad ass": 1.5, "yeah right": -2,
    "cut the mustard": 2, "kiss of death": -1.5, "hand to mouth": -2,
}


def _lit_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(float(v))]
    return F.create_map(*items)


# ---------------------------------------------------------------- matching

def match_terms(items: DataFrame, id_col: str, text: Column, dictionary: DataFrame,
                max_len: int | None = None) -> DataFrame:
    """Per item, the dictionary entries found in ``text``.

    ``dictionary`` has ``key`` (upper case), ``kind`` and ``value``.  Returns
    ``(id_col, kind, value)`` for each distinct hit: the key stands in the text
    and touches no word character on either side.  Keys of one run of symbol
    characters are joined with the text's own runs, as long as the longest key
    unless ``max_len`` is given; keys holding spaces, hyphens or other
    characters are matched as phrases.
    """
    plain = ~F.col("key").rlike(f"[^{SYMBOL_CHARS}]")
    keys = dictionary.agg(F.max(F.when(plain, F.length("key"))).alias("longest"), F.count_if(~plain).alias("phrases")).first()
    longest = max_len or keys.longest or 1
    # explode_outer, as explode would have the candidates worked out once more to leave out texts without any.
    found = items.select(id_col, symbol_runs(text).alias("_runs")).select(id_col, symbol_candidates(F.col("_runs"), longest).alias("_found"))
    cands = found.select(id_col, F.explode_outer("_found").alias("_word")).where(F.length("_word") <= longest).select(id_col, F.upper("_word").alias("key"))
    hits = cands.join(broadcast_if_small(dictionary.where(plain)), "key", "inner").select(id_col, "kind", "value")
    if keys.phrases:
        terms = dictionary.where(~plain).select(F.struct("kind", "value").alias("entry"), F.col("key").alias("term"))
        found = match_phrases(items.select(id_col, text.alias("text")), id_col, "text", terms, key="entry")
        hits = hits.union(found.select(id_col, "entry.kind", "entry.value"))
    return hits.distinct()


def term_dictionary(watchlist: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Dictionary of watchlist symbols (kind ``symbol``) and finance terms (``positive``/``negative``)."""
    d = watchlist.select(F.upper("symbol").alias("key"), F.lit("symbol").alias("kind"), F.col("symbol").alias("value"))
    if terms is not None:
        t = (terms.where(F.col("list_name").isin("finance_positive", "finance_negative"))
             .select(F.upper("term").alias("key"),
                     F.when(F.col("list_name") == "finance_positive", "positive").otherwise("negative").alias("kind"),
                     F.col("term").alias("value")))
        d = d.unionByName(t)
    return d.distinct()


def mention_columns(items: DataFrame, id_col: str, text: Column, dictionary: DataFrame,
                    require_mention: bool = True) -> DataFrame:
    """Add ``mentioned_symbols``, keyword arrays, counts and ``keyword_sentiment_score``.

    Arrays are sorted and distinct; with ``require_mention`` only items that
    mention at least one symbol are kept.
    """
    hits = match_terms(items, id_col, text, dictionary)

    def collect(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))

    per_item = hits.groupBy(id_col).agg(collect("symbol").alias("mentioned_symbols"),
                                        collect("positive").alias("positive_keywords"),
                                        collect("negative").alias("negative_keywords"))
    how = "inner" if require_mention else "left"
    out = items.join(per_item, id_col, how)
    empty = F.array().cast("array<string>")
    out = out.select(*items.columns, *[F.coalesce(F.col(c), empty).alias(c) for c in
                                       ("mentioned_symbols", "positive_keywords", "negative_keywords")])
    if require_mention:
        out = out.where(F.size("mentioned_symbols") > 0)
    pos, neg = F.size("positive_keywords"), F.size("negative_keywords")
    return out.select("*", pos.alias("positive_keyword_count"), neg.alias("negative_keyword_count"),
                      (pos - neg).alias("keyword_sentiment_score"))


# ---------------------------------------------------------------- lexicon

def lexicon_override(terms: DataFrame, priority: Sequence[str] = ("finance_negative", "finance_positive", "base")
                     ) -> DataFrame:
    """One valence per term: the first list in ``priority`` that holds it wins (its greatest valence)."""
    g = terms.groupBy("term").agg(*[F.max(F.when(F.col("list_name") == name, F.col("valence"))).alias(f"_{i}")
                                    for i, name in enumerate(priority)])
    valence = F.coalesce(*[F.col(f"_{i}") for i in range(len(priority))])
    origin = F.coalesce(*[F.when(F.col(f"_{i}").isNotNull(), F.lit(name)) for i, name in enumerate(priority)])
    return g.select("term", valence.alias("valence"), origin.alias("origin"))


# ---------------------------------------------------------------- valence

def _layer(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def with_neighbours(texts: DataFrame, words: str) -> DataFrame:
    """One row for every word of the list ``words``, with the three words before and the two after it.

    ``_p`` is its place from 0, ``_tokens`` the number of words and ``_but`` the place of the first "but".
    An empty list gives one row without a word.
    """
    w = F.col(words)
    gap = F.lit(None).cast("string")
    shifted = {"_w": w, **{f"_w{k}": F.concat(F.array(*[gap] * k), w) for k in (1, 2, 3)},
               **{f"_n{k}": F.slice(w, k + 1, F.greatest(F.size(w), F.lit(1))) for k in (1, 2)}}
    but = F.array_position(w, "but")
    rows = texts.select(*[c for c in texts.columns if c != words], F.size(w).alias("_tokens"), F.when(but > 0, but - 1).alias("_but"),
                        F.posexplode(F.arrays_zip(*[c.alias(n) for n, c in shifted.items()])).alias("_p", "_near"))
    # The shifted lists end later than the text does.
    return rows.where((F.col("_p") < F.col("_tokens")) | (F.col("_p") == 0)).select(
        *[c for c in rows.columns if c != "_near"], *[F.col("_near")[n].alias(n) for n in shifted])


def _negated(w: Column) -> Column:
    return F.coalesce(w.isin(*NEGATE) | w.contains("n't"), F.lit(False))


def _is(w: Column, *words: str) -> Column:
    return F.coalesce(w.isin(*words), F.lit(False))


def valence_scores(items: DataFrame, id_col: str, text: Column, lexicon: DataFrame,
                   prefix: str = "", clean: bool = True) -> DataFrame:
    """Rule-based valence scores (``compound``, ``positive``, ``negative``, ``neutral``) per item.

    Works on cleaned text (lower case, no punctuation), so the capital and
    punctuation rules of the method never fire.  Tokens are white-space
    separated with one-character tokens dropped; a repeated word scores with
    the context of its first occurrence.  Null or empty text scores 0.
    ``lexicon`` has ``term`` and ``valence``.

    Every token brings its neighbours along, so all but the lexicon's words are
    dropped where the text is read, and only these few are shuffled.
    """
    cleaned = clean_text(text) if clean else text
    words = F.filter(F.split(F.coalesce(cleaned, F.lit("")), " "), lambda t: F.length(t) > 1)
    toks = with_neighbours(items.select(id_col, words.alias("_words")), "_words")
    lex = broadcast_if_small(lexicon.select("term", "valence"))

    def looked_up(df: DataFrame, word: str, found: Column) -> DataFrame:
        return df.join(lex, F.col(word) == F.col("term"), "left").select(*df.columns, found)

    # The first token stands for its text, also where no word is in the lexicon.
    df = looked_up(toks, "_w", F.col("valence").alias("_lv")).where(F.col("_lv").isNotNull() | (F.col("_p") == 0))
    # Every occurrence of a word takes the value of its first one, so it takes the words around that.  The window
    # also ends the generated loop over all tokens before the rules: as one method it would be too long to be compiled.
    around = ("_w1", "_w2", "_w3", "_n1", "_n2")
    first = F.first(F.struct(*around)).over(Window.partitionBy(id_col, "_w").orderBy("_p"))
    df = df.select(id_col, "_w", "_p", "_but", "_tokens", "_lv", first.alias("_first"))
    df = df.select(*[c for c in df.columns if c != "_first"], *[F.col("_first")[c].alias(c) for c in around])
    for k in (1, 2, 3):
        df = looked_up(df, f"_w{k}", F.col("valence").isNotNull().alias(f"_in{k}"))
    # Booster increments by set membership: a hash-set test per token, where a
    # literal map would be scanned entry by entry.
    incr = [k for k, v in BOOSTERS.items() if v > 0]
    decr = [k for k, v in BOOSTERS.items() if v < 0]

    def boost_of(word: Column) -> Column:
        return F.when(word.isin(*incr), F.lit(B_INCR)).when(word.isin(*decr), F.lit(B_DECR))

    def is_booster(word: Column) -> Column:
        return F.coalesce(word.isin(*BOOSTERS), F.lit(False))
    w0, w1, w2, w3, n1, n2 = (F.col(c) for c in ("_w", "_w1", "_w2", "_w3", "_n1", "_n2"))

    def step(v: Column, wk: Column, ink: Column, scale: float) -> tuple[Column, Column]:
        applies = wk.isNotNull() & ~F.coalesce(ink, F.lit(False))
        b = F.coalesce(boost_of(wk), F.lit(0.0))
        s = F.when(v < 0, -b).otherwise(b) * scale
        return applies, v + s

    v = F.col("_lv")
    a0, v0 = step(v, w1, F.col("_in1"), 1.0)
    df = _layer(df, {"_v0": F.when(a0, F.when(_negated(w1), v0 * N_SCALAR).otherwise(v0)).otherwise(v)})
    v = F.col("_v0")
    a1, v1 = step(v, w2, F.col("_in2"), 0.95)
    never1 = (F.coalesce(w2 == "never", F.lit(False)) & _is(w1, "so", "this"))
    v1 = F.when(never1, v1 * 1.5).when(_negated(w2), v1 * N_SCALAR).otherwise(v1)
    df = _layer(df, {"_v1": F.when(a1, v1).otherwise(v)})
    v = F.col("_v1")
    a2, v2 = step(v, w3, F.col("_in3"), 0.9)
    never2 = (F.coalesce(w3 == "never", F.lit(False)) & _is(w2, "so", "this")) | _is(w1, "so", "this")
    v2 = F.when(never2, v2 * 1.25).when(_negated(w3), v2 * N_SCALAR).otherwise(v2)
    df = _layer(df, {"_v2a": v2})
    idioms = _lit_map(IDIOMS)
    sp = F.lit(" ")
    seqs = [F.concat(w1, sp, w0), F.concat(w2, sp, w1, sp, w0), F.concat(w2, sp, w1),
            F.concat(w3, sp, w2, sp, w1), F.concat(w3, sp, w2)]
    # An array function, so that this step is generated as many short methods.
    idiom = F.get(F.filter(F.array(*[idioms[s] for s in seqs]), lambda x: x.isNotNull()), 0)
    v2 = F.coalesce(idiom, F.col("_v2a"))
    v2 = F.coalesce(idioms[F.concat(w0, sp, n1)], v2)
    v2 = F.coalesce(idioms[F.concat(w0, sp, n1, sp, n2)], v2)
    bigram = is_booster(F.concat(w3, sp, w2)) | is_booster(F.concat(w2, sp, w1))
    v2 = F.when(bigram, v2 + B_DECR).otherwise(v2)
    df = _layer(df, {"_v2": F.when(a2, v2).otherwise(v)})
    v = F.col("_v2")
    not_in1 = ~F.coalesce(F.col("_in1"), F.lit(False))
    least = F.coalesce(w1 == "least", F.lit(False)) & not_in1
    v = (F.when(w2.isNotNull() & least, F.when(~_is(w2, "at", "very"), v * N_SCALAR).otherwise(v))
         .when(w1.isNotNull() & least, v * N_SCALAR).otherwise(v))
    skip = is_booster(w0) | ((w0 == "kind") & F.coalesce(n1 == "of", F.lit(False)))
    df = df.select(id_col, "_p", "_but", "_tokens", F.when(skip | F.col("_lv").isNull(), F.lit(0.0)).otherwise(v).alias("_s0"))
    but = F.col("_but")
    s = F.when(but.isNull(), F.col("_s0")).when(F.col("_p") < but, F.col("_s0") * 0.5).when(
        F.col("_p") > but, F.col("_s0") * 1.5).otherwise(F.col("_s0"))
    df = _layer(df, {"_s": s})
    agg = df.groupBy(id_col).agg(
        F.sum("_s").alias("_sum"),
        F.sum(F.when(F.col("_s") > 0, F.col("_s") + 1)).alias("_pos"),
        F.sum(F.when(F.col("_s") < 0, F.col("_s") - 1)).alias("_neg"),
        (F.sum(F.when(F.col("_p") == 0, F.col("_tokens"))) - F.count_if(F.col("_s") != 0)).alias("_neu"))
    agg = _layer(agg, {"_total": F.coalesce(F.col("_pos"), F.lit(0.0)) + F.abs(F.coalesce(F.col("_neg"), F.lit(0.0))) + F.col("_neu")})
    sm = F.col("_sum")
    share = lambda part: F.abs(F.try_divide(F.coalesce(part, F.lit(0)), F.col("_total")))
    scores = {"compound": sm / F.sqrt(sm * sm + 15), "positive": share(F.col("_pos")), "negative": share(F.col("_neg")), "neutral": share(F.col("_neu"))}
    exact = agg.select(id_col, *[c.alias(f"_{n}") for n, c in scores.items()])  # rounding reads each score many times
    return exact.select(id_col, *[F.coalesce(round_half_even(F.col(f"_{n}"), 4 if n == "compound" else 3), F.lit(0.0)).alias(f"{prefix}{n}") for n in scores])
