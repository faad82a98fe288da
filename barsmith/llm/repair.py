"""Repair of conversations whose turns are blank, repeated, cut off or out of order, by the cheapest edits.

A conversation may begin with a system turn; then user and assistant alternate,
and an assistant has the last word.  Finding the cheapest edits is a shortest path
through the turns.  Long conversations are worked on in chunks, all at once: each
chunk first takes a guess for what the turns after it cost.  Wrong guesses fade
after a few turns, up to a constant that is the same for all states and so changes
no choice; chunks rerun until no cost vector changes but by a constant.  The
edits are then traced forward along these costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize

# Costs of the edits; a cut-off turn costs more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# What the last turn kept so far was: none, or the role with this initial. Roles with other initials can't stay.
STATES = "-sua"
FOLLOWS = (2, 2, 3, 2)
# A row's code: its role's place in STATES (0: another role), and what is wrong with it.
GONE, SHORT = 4, 8
SPACE = " \t\n\x0b\f\r"
# Rows of one conversation that are worked on in one piece.
CHUNK = 4096
Costs = tuple[int, int, int, int]


def with_inserts(costs: list[int]) -> Costs:
    """Costs of going on from each state, of which the least is zero, if turns may be inserted first."""
    best = [min(costs[s], INSERT + costs[FOLLOWS[s]], 2 * INSERT + costs[FOLLOWS[FOLLOWS[s]]]) for s in range(4)]
    return tuple(x - min(best) for x in best)


END = with_inserts([0, 99, 99, 0])


def choices(code: int, state: int, later: Costs) -> Iterator[tuple[int, str, int]]:
    """Cost to the end, edit and next state for all that can be done with a row in ``state``, in the letters' order."""
    role, extra = code & 3, CUT_OFF * bool(code & SHORT)
    yield DELETE + later[state], "D", state
    if not code & GONE:
        if role == FOLLOWS[state] or (role, state) == (1, 0):
            yield extra + later[role], "K", role
        yield REROLE + extra + later[FOLLOWS[state]], "R" + STATES[FOLLOWS[state]], FOLLOWS[state]


@lru_cache(None)  # few different vectors occur
def before(code: int, later: Costs) -> Costs:
    """The costs before a row, from those after it."""
    return with_inserts([min(choices(code, s, later))[0] for s in range(4)])


@lru_cache(None)
def cheapest(code: int | None, state: int, later: Costs) -> tuple[str, int]:
    """The cheapest edits up to and including a row (None: the end), first in alphabetical order, and the state after them."""
    ways = [list(choices(code, s, later)) if code is not None else [(0 if s in (0, 3) else 99, "", s)] for s in range(4)]
    costs = [min(w)[0] for w in ways]
    edits = ""
    while True:
        inserted = [costs[state], INSERT + costs[FOLLOWS[state]], 2 * INSERT + costs[FOLLOWS[FOLLOWS[state]]]]
        ready = next((w for w in ways[state] if w[0] == min(inserted)), None)
        if ready and (ready[1] in ("", "D") or min(inserted) not in inserted[1:]):
            return edits + ready[1], ready[2]
        state = FOLLOWS[state]
        edits += "I" + STATES[state]


def traced(codes: list[int], later: Costs, state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each row of a chunk that is entered in ``state``, then those at the end if it is the ``last``; the state after it."""
    after = []
    for code in reversed(codes):
        after.append(later)
        later = before(code, later)
    edits = []
    for code, later in zip(codes, reversed(after)):
        edit, state = cheapest(code, state, later)
        edits.append(edit)
    if last:
        edit, state = cheapest(None, state, END)
        edits.append(edit)
    return edits, state


def checked(turns: DataFrame) -> DataFrame:
    """The different rows of ``turns``, numbered in order by ``id``, with ``copies``, how often each occurs, and its faults.

    ``blank``, ``again`` (role and text stood earlier) and ``cut_off``: the first that holds; further copies of a row are repeats.
    """
    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = materialize(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    at = F.struct(F.col("turn").isNotNull().alias("dated"), "turn")
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(at).alias("first")).select(F.col("conv_id").alias("of"), F.col("role").alias("role_"), F.col("text").alias("text_"), "first")
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("role_")) & (F.col("text") == F.col("text_")))
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    blank, again = ending == "", ~F.col("first").eqNullSafe(at)
    rows = rows.select("conv_id", "turn", "role", "text", "copies", blank.alias("blank"), (~blank & again).alias("again"), (~blank & ~again & ~ending.isin(".", "!", "?")).alias("cut_off"))
    # long texts aren't sampled for the ranges, only how they begin
    ranged = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    return materialize(ranged.withColumn("id", F.monotonically_increasing_id()))


def chunked(rows: DataFrame) -> DataFrame:
    """Chunks of conversations: ``conv_id, first`` (the id of its first row), ``codes``, ``next`` (the following chunk's
    first id), ``alone`` (no chunk before or after) and ``illegal``, how many rows may not have the next one after them."""
    role = F.when(F.col("role") == "", 1).otherwise(F.greatest(F.position(F.substring("role", 1, 1), F.lit(STATES)), F.lit(1))) - 1
    code = role + F.when(F.col("blank") | F.col("again"), GONE).when(F.col("cut_off"), SHORT).otherwise(0)
    chunks = rows.groupBy("conv_id", F.expr(f"id div {CHUNK}")).agg(F.min("id").alias("first"), F.array_sort(F.collect_list(F.struct("id", code.alias("code")))).alias("rows"))
    order = Window.partitionBy("conv_id").orderBy("first")
    chunks = chunks.select("conv_id", "first", F.col("rows.code").alias("codes"), F.lead(F.struct("first", F.col("rows.code")[0].alias("code"))).over(order).alias("after"), F.lag("first").over(order).alias("before"))
    roles = F.transform(F.concat("codes", F.when(F.col("after").isNull(), F.array().cast("array<int>")).otherwise(F.array("after.code"))), lambda x: x % 4)
    pairs = F.zip_with(roles, F.slice(roles, 2, CHUNK + 1), lambda a, b: 4 * a + b)  # null for the last row
    illegal = F.size(F.filter(pairs, lambda x: ~x.isin(4 * 1 + 2, 4 * 2 + 3, 4 * 3 + 2)))
    return materialize(chunks.select("conv_id", "first", "codes", F.col("after.first").alias("next"), (F.col("after").isNull() & F.col("before").isNull()).alias("alone"), illegal.alias("illegal")))


def with_costs(chunks: DataFrame) -> DataFrame:
    """``first, next, later``: for each chunk the costs after it, up to a constant."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes, costs in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                costs = tuple(costs)
                for code in reversed(codes):
                    costs = before(code, costs)
                found.append(costs)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(found, pa.list_(pa.int32()))], ["first", "next", "later", "costs"])

    def costs(guessed: DataFrame) -> DataFrame:
        return materialize(guessed.select("first", "next", "codes", "later").mapInArrow(run, "first long, next long, later array<int>, costs array<int>"))

    known = costs(chunks.withColumn("later", F.array(*map(F.lit, END))))
    while True:
        ahead = known.select(F.col("first").alias("next"), F.col("costs").alias("found"))
        wrong = known.join(ahead, "next").where("found <> later").select("first", F.col("found").alias("later"))
        if wrong.isEmpty():
            return known.select("first", "next", "later")
        mended = costs(chunks.join(wrong, "first"))
        known = materialize(known.join(mended, "first", "left_anti").unionByName(mended))


def entered(chunks: DataFrame) -> DataFrame:
    """Add to ``chunks(conv_id, first, next, codes, later)`` the ``state`` in which the edits before it leave off."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[traced(codes, tuple(later), state, False)[1] for state in range(4)] for codes, later in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["conv_id", "first", "ends"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), 0
        for batch in batches:
            found = []
            for conv, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                state = state if conv == conversation else 0
                found.append(state)
                conversation, state = conv, ends[state]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.int32())], ["first", "state"])

    passed = chunks.where("not alone").select("conv_id", "first", "codes", "later").mapInArrow(ends, "conv_id long, first long, ends array<int>")
    states = passed.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(follow, "first long, state int")
    return chunks.join(states, "first", "left").withColumn("state", F.coalesce("state", F.lit(0)))


def edits(chunks: DataFrame) -> DataFrame:
    """``conv_id, id, edit`` in text form: the edits of each row of ``chunks``; those at a conversation's end follow its last row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, last, codes, later, state = (c.to_pylist() for c in batch.columns)
            found = [traced(c, tuple(costs), s, end)[0] for c, costs, s, end in zip(codes, later, state, last)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.string()))], ["conv_id", "first", "edits"])

    found = chunks.select("conv_id", "first", F.col("next").isNull().alias("last"), "codes", "later", "state").mapInArrow(
        run, "conv_id long, first long, edits array<string>")
    return found.select("conv_id", "first", F.posexplode("edits").alias("nth", "edit")).select("conv_id", (F.col("first") + F.col("nth")).alias("id"), "edit").where("edit <> ''")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns(conv_id, turn, role, text)`` by the cheapest edits.

    Turns are taken by ``turn`` (nulls first), then role and text.  A turn can be
    kept (K), get the role user or assistant (R), or be deleted (D), which blank and repeated
    ones must; empty user and assistant turns can be inserted (I).  Of equally cheap ways
    the first in alphabetical order is taken.

    Returns the edits in order: ``conv_id, id, step, edit, times`` with the ``role`` and ``text``
    that remain (null after D); and the faults: ``conv_id, gaps`` (numbers missing among the turns),
    ``blank, duplicate, truncated, illegal`` (neighbours that may not follow each other).
    Null roles and texts are empty.  A null ``conv_id`` is a conversation too.  Other columns aren't read.
    """
    rows = checked(turns)
    chunks = chunked(rows)
    costs = with_costs(chunks)
    done = edits(materialize(entered(chunks.join(costs.drop("next"), "first"))))
    steps = done.select(F.col("conv_id").alias("of"), F.col("id").alias("at"), F.posexplode(F.regexp_extract_all("edit", F.lit("[A-Z][a-z]?"), F.lit(0))).alias("step", "edit"))
    steps = steps.join(rows.select("conv_id", "id", "role", "text"), F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("id")), "left")
    letter = F.substring("edit", 1, 1)
    role = F.when(letter == "K", F.col("role")).when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant")
    text = F.when(letter == "I", "").when(letter != "D", F.col("text"))
    steps = steps.select(F.col("of").alias("conv_id"), F.col("at").alias("id"), "step", letter.alias("edit"), F.lit(1).cast("long").alias("times"), role.alias("role"), text.alias("text"))
    copies = rows.where("copies > 1").select("conv_id", "id", F.lit(1 << 30).alias("step"), F.lit("D").alias("edit"), (F.col("copies") - 1).alias("times"),
                                             F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))

    one = F.col("copies")
    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), F.sum(F.when(F.col("blank"), one).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).when(F.col("again"), one).otherwise(one - 1)).alias("duplicate"), F.count_if("cut_off").alias("truncated"), F.sum(one - 1).alias("copied"))
    wrong = chunks.groupBy(F.col("conv_id").alias("of")).agg(F.sum("illegal").alias("illegal"))
    faults = counted.join(wrong, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("copied")).alias("illegal"))
    return steps.unionByName(copies), faults


def audits(steps: DataFrame) -> DataFrame:
    """``conv_id, audit`` (the letters of all edits in order) and ``repaired_sha256`` of what remains: ``role:text`` of each turn, a line feed between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array(["".join(d[1]) for d in done], pa.string()), pa.array([d[2].hexdigest() for d in done], pa.string())],
                                              ["conv_id", "audit", "repaired_sha256"])

        state = None
        for batch in batches:
            done = []
            for conv, edit, times, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    done += [state] if state else []
                    state = [conv, [], hashlib.sha256(), ""]
                state[1].append(edit * times)
                if edit != "D":
                    state[2].update(f"{state[3]}{role}:{text}".encode())
                    state[3] = "\n"
            yield out(done)
        if state:
            yield out([state])

    ordered = steps.repartition("conv_id").sortWithinPartitions("conv_id", "id", "step")
    return ordered.select("conv_id", "edit", "times", "role", "text").mapInArrow(run, "conv_id long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each different ``conv_id`` of ``conversations``, also those without turns: faults, ``cost`` and digests of the repair of ``turns``."""
    steps, faults = repaired(turns)
    steps = materialize(steps)
    kept_short = F.when(F.col("edit").isin("K", "R") & ~F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(0)
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE).when(F.col("edit") == "I", INSERT).otherwise(0)
    cost = steps.groupBy("conv_id").agg(F.sum(F.col("times") * (price + kept_short)).alias("cost"))
    found = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (faults, cost, audits(steps)):
        found = found.join(part.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
