"""The conversations here are made up for the tests."""

import hashlib
import random

import pytest

from noema.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, part string, place string"
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def plainly(turns):
    """Cost and edits of the best repair, worked out from the end with all ways written out.

    Each turn is its role's initial, whether its text is truncated and whether it has to go.
    """
    later = {}
    for at in range(len(turns), -1, -1):
        here = {state: (0, "") if at == len(turns) and state in ("", "a") else (10**9, "") for state in FOLLOW}
        for state in FOLLOW if at < len(turns) else ():
            role, truncated, gone = turns[at]
            ways = [("D", state, 2)]
            if not gone:
                ways += [("K", role, 5 * truncated), ("R", "u", 1 + 5 * truncated), ("R", "a", 1 + 5 * truncated)]
            here[state] = min((later[to][0] + cost, edit + later[to][1]) for edit, to, cost in ways if edit == "D" or to in FOLLOW[state] and to)
        for _ in range(3):
            for state, to in (("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                here[state] = min(here[state], (here[to][0] + 5, "I" + here[to][1]))
        later = here
    return later[""]


def code(role, truncated, gone):
    return "-" if gone else role.upper() if truncated else role


def random_turns(rng, size):
    return [(rng.choice("suaaux"), rng.random() < 0.2, rng.random() < 0.15) for _ in range(size)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 9, 40])
def test_finds_the_cheapest_edits_and_the_first_of_them(size):
    rng = random.Random(size)
    for _ in range(300):
        turns = random_turns(rng, size)
        codes = "".join(code(*t) for t in turns)
        leave = c.whole_leave(codes)
        assert "".join(c.edits_between(codes, c.START, leave)) + c.endings(leave)[1] == plainly(turns)[1]
        cuts = sorted({0, size, rng.randrange(size + 1), rng.randrange(size + 1)})
        pieces = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        costs = [[c.forward(p, entry) for entry in c.STATES] for p in pieces]
        ways = c.cross_borders([([x[0] for row in t for x in row], [x[1] for row in t for x in row]) for t in costs])
        apart = "".join("".join(c.edits_between(p, *way)) for p, way in zip(pieces, ways))
        assert apart + c.endings(ways[-1][1] if ways else c.START)[1] == plainly(turns)[1]


def expected(rows):
    """``conv_id`` to the report and the digest, from rows read one after the other."""
    by_conv = {}
    for conv, turn, role, text, *_ in rows:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    out = {}
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (*t[:3], hashlib.sha256(t[3].encode()).digest()))
        seen, kinds, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, text in turns:
            fault = "blank" if not text.strip(" \t\n\r\v\f") else "duplicate" if (role, text) in seen else (
                "truncated" if text.rstrip(" \t\n\r\v\f")[-1] not in ".!?" else None)
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            kinds.append((role[0] if role[0] in "sua" else "x", fault == "truncated", fault in ("blank", "duplicate")))
        cost, audit = plainly(kinds)
        state, lines, left = "", [], iter(turns)
        for edit in audit:
            turn = next(left) if edit != "I" else None
            if edit == "D":
                continue
            state = turn[2][0] if edit == "K" else "a" if state == "u" else "u"
            role = turn[2] if edit == "K" else {"u": "user", "a": "assistant"}[state]
            lines.append(f"{role}:{turn[3] if turn else ''}")
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        out[conv] = (gaps, *faults.values(), illegal, cost, audit, digest)
    return out


def repaired(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    edited = c.edit_turns(table).cache()
    digest = {r.conv_id: r.sha256 for r in c.digests(c.repaired_turns(table, edited)).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    out = {r.conv_id: (*[r[n] for n in names], digest.get(r.conv_id)) for r in c.report(edited).collect()}
    edited.unpersist()
    return out


def test_repairs_conversations_that_lie_in_many_partitions(spark):
    """One conversation holds most turns, and one of its texts comes again and again."""
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "assistant", "user", None, "tool"]
    texts = ["Yes.", "And then?", "No way!", "It breaks off", "", None, "\t", "Well.  ", "Fine"]

    def turn(conv, number):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Answer {rng.randrange(10**6)}."
        return conv, None if rng.random() < 0.02 else number, rng.choice(roles), text, "p", "q"

    rows = [turn(1, n) for n in range(3000)] + [turn(conv, n) for conv in range(2, 200) for n in range(rng.randrange(1, 9))]
    rows += rows[5:9] + [(None, 1, "user", "Who?", "", "")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert repaired(spark, rows) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_rows(spark):
    assert repaired(spark, []) == {}
