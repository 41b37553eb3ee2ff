"""Jobs over all facts, over word senses, and over a graph that is stored once."""

import datetime as dt
from collections import Counter

import pytest
from folders import tables
from noema.operators import inference as inf
from noema.plans import  ingest
from noema.sources import dumps
from noema.sources import tables as t


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_page_answer_gaps(spark, copy):
    d = tables(copy)
    fetched = {(r.term, r.rel_id) for r in ingest.latest_pages(spark, d).collect()}
    missing = {r.term for r in ingest.find_missing_terms(spark, d).collect()}

    def known(term, rel):
        return (term, rel) in fetched or (term, None) in fetched or term in missing

    nodes, cands = ingest.page_graph(spark, d)
    eids, names = {}, {}
    for r in nodes.collect():
        eids[r.name] = min(r.eid, eids.get(r.name, r.eid))
    for r in cands.collect():
        names.setdefault((r.node1, r.type), set()).add(r.name2)
    expected = Counter()
    answers = ingest.answer_questions_from_pages(spark, d).collect()
    rel_ids = {r.qid: r.rel_id for r in inf.validate_questions(t.questions(spark, d)).collect()}
    for q in answers:
        if q.status in ("no", "unknown_term") and q.term_a is not None and q.term_b is not None:
            rel = rel_ids[q.qid]
            hop = {1: 6, 2: 8}.get(q.mode, rel)
            found = names.get((eids.get(q.term_a), hop), set())
            lacking = sum(not known(x, rel) for x in found)
            first = known(q.term_a, hop)
            expected[q.qid, q.status, first, len(found), lacking, first and not lacking] += 1
    assert expected and rows(ingest.page_answer_gaps(spark, d)) == expected
