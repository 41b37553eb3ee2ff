"""Repair of damaged conversations: the cheapest edits that give well-formed turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noema import session

# What follows each state of a conversation: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
# Costs of edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60
NOT_SPACE = r"[^\x20\x09-\x0D]"
NAMES = {"u": "user", "a": "assistant"}


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """State, cost and edits after inserting no, one or two turns; a third would only lead back."""
    yield state, 0, ""
    for n in (1, 2):
        state = ASSISTANT if state == USER else USER
        yield state, n * INSERT, "I" * n


@lru_cache(None)
def moves(turn: str) -> tuple[tuple[int, int, int, str], ...]:
    """``before, after, cost, edits``: the best way from state to state over one turn.

    A turn is written as ``s``, ``u`` or ``a`` for its role, ``x`` for any other, in capitals if its text is
    truncated, and as ``-`` if it has to go.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        for state, cost, edits in _inserted(before):
            kept = cost + TRUNCATED * turn.isupper()
            ways = [(state, cost + DELETE, edits + "D")]
            if turn != "-":
                ways += [(after, kept + REROLE, edits + "R") for role, after in NEXT[state].items() if role != "s"]
                ways += [(after, kept, edits + "K") for role, after in NEXT[state].items() if role == turn.lower()]
            for after, total, done in ways:
                best[before, after] = min(best.get((before, after), (NEVER, "")), (total, done))
    return tuple((before, after, cost, edits) for (before, after), (cost, edits) in best.items())


@lru_cache(None)
def endings(state: int) -> tuple[int, str]:
    """Cost and edits of the turns still missing when a conversation ends in ``state``."""
    return min((cost, edits) for after, cost, edits in _inserted(state) if after in COMPLETE)


def forward(turns: str, entry: int) -> list[tuple[int, int]]:
    """For each state after ``turns``, the least cost of getting there from ``entry``, and a place.

    Places tell which state's cheapest edits come first in ASCII order. No edits are the beginning of
    another state's, so what follows never changes that order.
    """
    costs = [(NEVER, 0)] * 4
    costs[entry] = (0, 0)
    for turn in turns:
        reached = [(NEVER, 0, "")] * 4
        for before, after, cost, edits in moves(turn):
            total, place = costs[before]
            if total < NEVER:
                reached[after] = min(reached[after], (total + cost, place, edits))
        order = sorted({r[1:] for r in reached if r[0] < NEVER})
        costs = [(r[0], order.index(r[1:])) if r[0] < NEVER else (NEVER, 0) for r in reached]
    return costs


def backward(turns: str, leave: int) -> list[int]:
    """For each state before ``turns``, the least cost of getting from there to ``leave``."""
    costs = [NEVER] * 4
    costs[leave] = 0
    for turn in reversed(turns):
        earlier = [NEVER] * 4
        for before, after, cost, _ in moves(turn):
            earlier[before] = min(earlier[before], cost + costs[after])
        costs = earlier
    return costs


def edits_between(turns: str, entry: int, leave: int) -> list[str]:
    """The cheapest edits of each turn on the way from ``entry`` to ``leave``, the least in ASCII order.

    Costs from the front and from the back meet in the middle. The best state to cross there cuts the
    task into two of half the length, so that memory grows with the turns and not with their paths.
    """
    if len(turns) < 2:
        return [edits for before, after, _, edits in moves(turns) if (before, after) == (entry, leave)] if turns else []
    middle = len(turns) // 2
    rest = backward(turns[middle:], leave)
    crossings = [(cost + rest[state], place, state) for state, (cost, place) in enumerate(forward(turns[:middle], entry))]
    state = min(crossings)[2]
    return edits_between(turns[:middle], entry, state) + edits_between(turns[middle:], state, leave)


@lru_cache(100_000)
def repaired(turns: str, entry: int, leave: int) -> tuple[str, ...]:
    """``edits_between``, remembered: most conversations have few turns and look alike."""
    return tuple(edits_between(turns, entry, leave))


def best_leave(costs: list[tuple[int, int]]) -> int:
    """The state in which to end a conversation."""
    return min(STATES, key=lambda s: (costs[s][0] + endings(s)[0], costs[s][1]))


def turns_with_faults(rows: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, turn, role, text_key, copy, initial, fault, code``.

    ``fault`` is the first that applies: ``blank`` without any text, ``duplicate`` if the conversation
    had the same role and text before, ``truncated`` if the text doesn't end in ``.``, ``!`` or ``?``.
    ``copy`` counts equal turns, and ``code`` is what ``moves`` reads. Texts stay behind; ``text_key`` is their digest.
    """
    text = F.coalesce(rows["text"].cast("string"), F.lit(" "))
    plain = rows.select(
        rows["conv_id"].alias("conv_id"), rows["turn"].cast("bigint").alias("turn"), F.coalesce(rows["role"].cast("string"), F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("text_key"), F.when(~text.rlike(NOT_SPACE), "blank").when(
            ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").alias("own_fault"),
    )
    same = ["conv_id", "role", "text_key"]
    turns = plain.groupBy(*same, "turn").agg(F.count(F.lit(1)).alias("copies"), F.first("own_fault").alias("own_fault"))
    # The key below names one turn each, so a text said very often doesn't end up in one task.
    first = turns.groupBy(*same).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("_turn"))
    first = first.select(*[F.col(c).alias(f"_{c}") for c in same], "_turn")
    is_first = F.col("turn").eqNullSafe(F.col("_turn"))
    for c in same:
        is_first &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    initial = F.substr("role", F.lit(1), F.lit(1))
    fault = F.when(F.col("own_fault") == "blank", "blank").when(F.col("_text_key").isNull() | (F.col("copy") > 1), "duplicate").otherwise(F.col("own_fault"))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        turns.join(first, is_first, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("conv_id", "turn", "role", "text_key", "copy", initial.alias("initial"), fault.alias("fault"))
        .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code))
    )


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last conversation of a partition, which others may share, each with its costs from every state."""
    pieces: list[list] = []
    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for (part, conv), rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "code", "initial"))), lambda r: r[:2]):
            codes, initials = zip(*(r[2:] for r in rows))
            if pieces and pieces[-1][1] == conv:
                pieces[-1][2].extend(codes)
                pieces[-1][3] = initials[-1]
            else:
                pieces[1:] = [[part, conv, list(codes), initials[-1]]]
    for part, conv, codes, last in pieces:
        costs = [forward(codes, entry) for entry in STATES]
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array([conv], kind), "part": pa.array([part], pa.int32()), "last": [last],
            "costs": pa.array([[c for row in costs for c, _ in row]], pa.list_(pa.int64())),
            "places": pa.array([[p for row in costs for _, p in row]], pa.list_(pa.int64())),
        })


def cross_borders(pieces: list[tuple[list[int], list[int]]]) -> list[tuple[int, int]]:
    """The states in which the best repair of a conversation enters and leaves each of its pieces.

    A piece comes with its costs and places from every state to every state, row by row.
    """
    costs, came_from = [(0, 0)] + [(NEVER, 0)] * 3, []
    for piece, places in pieces:
        ways = [min((min(costs[b][0] + piece[4 * b + a], NEVER), costs[b][1], places[4 * b + a], b) for b in STATES) for a in STATES]
        order = sorted({w[1:3] for w in ways if w[0] < NEVER})
        costs = [(w[0], order.index(w[1:3])) if w[0] < NEVER else (NEVER, 0) for w in ways]
        came_from.append([w[3] for w in ways])
    state, out = best_leave(costs), []
    for before in reversed(came_from):
        out.append((before[state], state))
        state = before[state]
    return out[::-1]


def _plan(pieces: pa.Table) -> pa.Table:
    rows = pieces.sort_by("part").to_pylist()
    ways = cross_borders([(r["costs"], r["places"]) for r in rows])
    return pa.table({
        "conv": pieces["conv_id"], "in_part": pa.array([r["part"] for r in rows], pa.int32()),
        "entry": pa.array([b for b, _ in ways], pa.int32()), "leave": pa.array([a for _, a in ways], pa.int32()),
        "earlier": pa.array([None] + [r["last"] for r in rows[:-1]], pa.string()), "ends": [False] * (len(rows) - 1) + [True],
    })


def _results(codes: str, edits: list[str], entry: int) -> Iterator[tuple[int, str]]:
    """For each turn, what its edits cost and the turns they leave: ``k`` as it was, ``u`` or ``a`` with
    another role, ``U`` or ``A`` inserted."""
    state = entry
    for code, done in zip(codes, edits):
        cost, left = 0, ""
        for edit in done:
            if edit == "D":
                cost += DELETE
                continue
            role = code.lower() if edit == "K" else "a" if state == USER else "u"
            state = NEXT[state][role]
            cost += INSERT if edit == "I" else TRUNCATED * code.isupper() + REROLE * (edit == "R")
            left += "k" if edit == "K" else role.upper() if edit == "I" else role
        yield cost, left


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of all turns in a partition, whose conversations lie in order."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    edits, costs, left, illegal = [], [], [], []
    rows = zip(*(table[c].to_pylist() for c in ("conv_id", "code", "initial", "entry", "leave", "earlier", "ends")))
    for _, turns in groupby(rows, lambda r: r[0]):
        _, codes, initials, entries, leaves, earlier, ends = zip(*turns)
        codes, entry, leave = "".join(codes), entries[0], leaves[0]
        if entry is None:  # a conversation that lies in this partition as a whole
            entry, leave = START, whole_leave(codes)
        done = list(repaired(codes, entry, leave) if len(codes) < 64 else edits_between(codes, entry, leave))
        if ends[0] is not False:
            done[-1] += endings(leave)[1]
        results = list(_results(codes, done, entry))
        edits += done
        costs += [c for c, _ in results]
        left += [t for _, t in results]
        illegal += [a is not None and a + b not in ("su", "ua", "au") for a, b in zip((earlier[0], *initials), initials)]
    table = table.select(["conv_id", "turn", "role", "text_key", "fault", "part", "place"]).append_column("edits", pa.array(edits, pa.string()))
    table = table.append_column("cost", pa.array(costs, pa.int64())).append_column("left", pa.array(left, pa.string()))
    yield from table.append_column("illegal", pa.array(illegal, pa.bool_())).to_batches()


@lru_cache(100_000)
def whole_leave(turns: str) -> int:
    """The state in which the best repair of a whole conversation leaves it."""
    return best_leave(forward(turns, START))


def edit_turns(rows: DataFrame) -> DataFrame:
    """Every turn of ``rows`` (``conv_id, turn, role, text``) with the edits that repair its conversation.

    Turns must read as nothing, or as an optional system turn and then user and assistant turns in
    alternation, the assistant last. ``edits`` holds ``K`` (keep), ``R`` (other role) or ``D`` (delete) for the turn
    and ``I`` for each turn inserted next to it. All edits of a conversation together cost the least possible; of
    equally cheap ones they are the first in ASCII order. Further columns: ``fault`` (see
    ``turns_with_faults``), ``cost``, ``illegal`` (the role can't follow the one before), ``left`` (the turns
    that remain), ``part, place`` (the order of turns) and ``conv_id, turn, role, text_key``.

    Turns go by their number, those without one first, then by role and digest. A null role or text counts as
    one space. Rows that are equal are turns of their own. Other columns are left out.

    Turns are sorted over all partitions, so a long conversation lies in many of them. Each partition
    reports what its first and last conversation cost from any state to any other. From these few rows
    follow the states at the borders, and then each partition is repaired by itself.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key"), F.col("copy")]
    turns = session.pin(
        turns_with_faults(rows).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    )
    key = turns.schema["conv_id"].dataType.simpleString()
    borders = turns.select("part", "conv_id", "code", "initial").mapInArrow(
        _borders, f"conv_id {key}, part int, last string, costs array<bigint>, places array<bigint>"
    )
    plan = borders.groupBy("conv_id").applyInArrow(_plan, f"conv {key}, in_part int, entry int, leave int, earlier string, ends boolean")
    shared = F.broadcast(plan)  # two rows a partition
    known = turns.join(shared, turns["conv_id"].eqNullSafe(shared["conv"]) & (turns["part"] == shared["in_part"]), "left")
    return known.mapInArrow(_edit, (
        f"conv_id {key}, turn bigint, role string, text_key binary, fault string, part int, place bigint, "
        "edits string, cost bigint, left string, illegal boolean"
    ))


def report(edited: DataFrame) -> DataFrame:
    """Per conversation of ``edit_turns``: its faults, the missing turn numbers, the cost and the edits in order."""
    def count(condition: str | Column) -> Column:
        return F.count(F.when(F.expr(condition) if isinstance(condition, str) else condition, 1))

    turns = edited.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count("illegal").alias("illegal"), F.sum("cost").alias("cost"),
    )

    def joined(order: str, text: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, text))), lambda x: x[text]), "").alias("audit")

    # First by partition, so that no long list of single edits is gathered.
    audits = edited.groupBy("conv_id", "part").agg(joined("place", "edits")).groupBy("conv_id").agg(joined("part", "audit"))
    return turns.join(audits.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")


def repaired_turns(rows: DataFrame, edited: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of ``rows`` as ``edited`` leaves them, in the order of ``place``."""
    left = edited.select(
        "conv_id", "role", "text_key", "place", F.posexplode(F.regexp_extract_all("left", F.lit("."), F.lit(0))).alias("n", "kind")
    )
    named = F.when(F.lower("kind") == "u", NAMES["u"]).when(F.lower("kind") == "a", NAMES["a"]).otherwise(F.col("role"))
    place = F.struct("place", "n").alias("place")
    inserted = left.filter(F.col("kind").isin("U", "A")).select("conv_id", place, named.alias("role"), F.lit("").alias("text"))
    text = F.coalesce(rows["text"].cast("string"), F.lit(" "))
    texts = rows.select(
        rows["conv_id"].alias("_conv"), F.coalesce(rows["role"].cast("string"), F.lit(" ")).alias("_role"),
        F.unhex(F.sha2(text, 256)).alias("_key"), text.alias("text"),
    ).dropDuplicates(["_conv", "_role", "_key"])
    # No conversation keeps the same role and text twice, so each text is joined once.
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("text_key") == F.col("_key"))
    kept = left.filter(~F.col("kind").isin("U", "A")).join(texts, same).select("conv_id", place, named.alias("role"), "text")
    return kept.unionByName(inserted)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation written as lines ``role:text``, from ``conv_id, place, role, text``.

    Turns pass through in order, one at a time, so the length of a conversation doesn't matter.
    """
    key = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, kind = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for to, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or to != conv:
                    if state is not None:
                        yield done()
                    conv, state = to, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
        if state is not None:
            yield done()

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(
        digest, f"conv_id {key}, sha256 string"
    )
