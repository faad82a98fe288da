"""Text normalisation and candidate extraction as Spark column expressions.

Word characters are Unicode letters, Unicode digits and ``_`` everywhere in
this module (Spark's ``\\w`` is ASCII-only, so the class is spelled out).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
WORD_RUN = r"[\p{L}\p{N}_]+"

# Characters a ticker symbol may hold beside word characters: the class
# separator '.' (as in BRK.B) and the index prefix '^'.
SYMBOL_CHARS = r"\p{L}\p{N}_.^"
SYMBOL_RUN = f"[{SYMBOL_CHARS}]+"


def clean_text(col: Column) -> Column:
    """Normalise text for scoring, in this order.

    1. Unicode lower case.
    2. Delete each run that starts with ``http`` or ``www`` up to the next white space.
    3. Delete ``@`` and the run of word characters after it.
    4. Collapse each run of white space to one space and trim.
    5. Delete every character that is not a word character or a space (this
       may leave double spaces, which stay).
    Null text stays null.
    """
    t = F.lower(col)
    t = F.regexp_replace(t, r"(?U)(?:http|www)\S*", "")
    t = F.regexp_replace(t, "@" + WORD_RUN, "")
    t = F.trim(F.regexp_replace(t, r"(?U)\s+", " "))
    return F.regexp_replace(t, r"[^\p{L}\p{N}_ ]", "")


def symbol_runs(col: Column) -> Column:
    """Maximal runs of the characters that a symbol may hold, in order."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(SYMBOL_RUN), 0)


def symbol_candidates(runs: Column, max_len: int = 12) -> Column:
    """Substrings of a text's ``symbol_runs`` that could be whole-word symbol mentions, repeats included.

    A symbol matches where it is neither preceded nor followed by a word
    character.  Every such match lies inside a maximal run of word
    characters, ``.`` and ``^``; inside the run it starts at the run start or
    right after a ``.``/``^`` and ends at the run end or right before one.
    All those substrings are the candidates (those inside a run up to
    ``max_len`` characters), so an equi-join of them with a symbol table finds
    exactly the matches.  Plain word runs are among the candidates, so
    whole-word terms match too.
    """
    one = F.lit(1)

    def is_sep(r: Column, pos: Column) -> Column:
        return r.substr(pos, one).isin(".", "^")

    def from_start(r: Column, k: Column) -> Column:
        ends = F.filter(F.sequence(k, F.least(F.length(r), k + (max_len - 1))),
                        lambda e: (e == F.length(r)) | is_sep(r, e + 1))
        return F.transform(ends, lambda e: r.substr(k, e - k + 1))

    def inside(r: Column) -> Column:
        starts = F.filter(F.sequence(one, F.length(r)), lambda k: (k == 1) | is_sep(r, k - 1))
        return F.flatten(F.transform(starts, lambda k: from_start(r, k)))

    # Most runs hold no separator: their only candidate is the run itself.
    parted = F.filter(runs, lambda r: r.contains(".") | r.contains("^"))
    return F.concat(runs, F.flatten(F.transform(parted, inside)))


def word_tokens(col: Column) -> Column:
    """Runs of word characters, in order."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(WORD_RUN), 0)


def whole_word_pattern(term: str, ignore_case: bool = True) -> str:
    """Java regex matching ``term`` literally, not touching word characters on either side."""
    flags = "(?i)" if ignore_case else ""
    return f"{flags}(?<!{WORD})\\Q{term}\\E(?!{WORD})"


def parse_iso_utc(col: Column) -> Column:
    """ISO 8601 text with ``Z`` or a numeric offset as UTC wall-clock ``timestamp_ntz``; else null."""
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
    ok = F.coalesce(col.rlike(iso), F.lit(False))
    return F.when(ok, col.try_cast("timestamp")).cast("timestamp_ntz")


def join_list(col: Column, sep: str = ",") -> Column:
    """A list column as ``sep``-joined text, for sinks without array types; null and empty lists give ``''``."""
    return F.coalesce(F.array_join(col, sep), F.lit(""))


def split_list(col: Column, sep: str = ",") -> Column:
    """Text written by ``join_list`` back to a list; null or empty text gives an empty list."""
    empty = F.array().cast("array<string>")
    return F.when(F.coalesce(F.length(col), F.lit(0)) == 0, empty).otherwise(F.split(col, F.lit(sep), -1))
