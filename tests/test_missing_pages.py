"""Which pages to fetch and which terms don't exist, against plain statements of both."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

import pages_reference as ref
from folders import tables
from noema import catalog
from noema.operators import ingest
from noema.plans import ingest as jobs

MODES = {1: 6, 2: 8}


def read(folder, columns, table):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def missing_terms(folder):
    """term: (last mark, told by pages)."""
    marks = {}
    for term, at in read(folder, "term, marked_at AT TIME ZONE 'UTC'", "empty_marks"):
        marks[term] = max(at, marks.get(term, at))
    from_pages = ref.missing_terms(folder)
    good = {p["term"] for p in ref.pages(folder) if ref.CODE_OPEN.search(p["body"].decode("latin-1"))}
    named = {name for (name,) in read(folder, "name", "terms")}
    return {t: (marks.get(t), t in from_pages) for t in {*marks, *from_pages} - good - named}


def pending(folder):
    """Every question's first page and the pages of its candidates, one question after the other."""
    names = {eid: name for eid, name in read(folder, "eid, name", "terms") if name is not None}
    first = {}
    for eid, name in names.items():
        first[name] = min(eid, first.get(name, eid))
    targets = {}
    for a, kind, b in set(read(folder, "node1, type, node2", "links")):
        if a in names and b in names:
            targets.setdefault((a, kind), set()).add(names[b])
    have = {(p["term"], p["rel_id"]) for p in ref.pages(folder) if ref.CODE_OPEN.search(p["body"].decode("latin-1"))}
    relations = {name: number for name, number in read(folder, "trname, rtid", "relation_types") if name in catalog.RELATIONS}
    gone, out = missing_terms(folder), set()
    for term, relation, mode in set(read(folder, "term_a, relation, mode", "questions")):
        if relation in relations and mode in (1, 2, 3) and term is not None:
            hop = MODES.get(mode, relations[relation])
            wanted = {(term, hop)} | {(x, relations[relation]) for x in targets.get((first.get(term), hop), ())}
            out |= {(t, r) for t, r in wanted if not {(t, r), (t, None)} & have and t not in gone}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_agrees_with_looking_at_each_question(spark, name):
    folder = tables(name)
    got = Counter((r.term, r.rel_id) for r in jobs.pending_dumps(spark, folder).collect())
    assert got == Counter(pending(folder))
    listed = jobs.refresh_missing_terms(spark, folder).collect()
    assert {r.term: (r.marked_at, r.from_pages) for r in listed} == missing_terms(folder) and len(listed) == len(missing_terms(folder))


def test_terms_known_to_be_missing_are_not_fetched_again(spark):
    nodes = spark.createDataFrame([(1, "chat"), (2, "animal")], "eid long, name string")
    cands = spark.createDataFrame([(1, 1, 6, 2, 50, "animal", 1)], "rid long, node1 long, type int, node2 long, w int, name2 string, rank long")
    asked = [(1, "chat", "r_has_part", "patte", 1), (2, "dahu", "r_has_part", "patte", 1), (3, "yeti", "r_isa", "animal", 3)]
    questions = spark.createDataFrame(asked, "qid long, term_a string, relation string, term_b string, mode int")
    at = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame(
        [(1, "chat", 6, "out", at, 200, None, bytearray(b"<code>"))],
        "page_id long, term string, rel_id int, direction string, fetched_at timestamp, http_status int, charset string, body binary",
    )
    missing = spark.createDataFrame([("dahu",), ("dahu",), ("Yeti",)], "term string")
    got = ingest.pending_dumps(nodes, cands, questions, pages, missing).collect()
    assert sorted(map(tuple, got)) == [("animal", 9), ("yeti", 6)]
