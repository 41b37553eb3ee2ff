from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

import pages_reference
from compare import _norm
from folders import tables
from noema import catalog
from noema.sources import tables as t
from noema.streaming import waiting


def expected(tables_dir):
    """``qid: (status, answered_at, every via that may be given)``, question by question."""
    parsed = pages_reference.parse(tables_dir)
    names, edges = {}, {}
    for (_, page, line), eid, name, *_ in sorted(parsed["node_rows"], key=lambda r: -r[0][2]):
        names.setdefault((page, eid), name)
    for (at, page, line), rid, n1, n2, kind, *_ in sorted(parsed["edge_rows"], key=lambda r: -r[0][2]):
        edges.setdefault((page, rid), (at, names.get((page, n1)), kind, names.get((page, n2))))
    since, targets = {}, defaultdict(set)
    for at, a, kind, b in edges.values():
        if a is not None and b is not None:
            since[a, kind, b] = min(at, since.get((a, kind, b), at))
            targets[a, kind].add(b)
    out = {}
    for q in pq.read_table(f"{tables_dir}/questions.parquet").to_pylist():
        r, a, b, asked = catalog.RELATIONS.get(q["relation"]), q["term_a"], q["term_b"], q["asked_at"]
        if r is None or q["mode"] not in (1, 2, 3) or a is None:
            continue
        h = {1: 6, 2: 8, 3: r}[q["mode"]]
        proofs = [(max(since[a, h, x], since[x, r, b]), x) for x in targets[a, h] if (x, r, b) in since]
        proofs += [(since[a, h, b], None)] if (a, h, b) in since else []
        first, limit = min((p for p, _ in proofs), default=None), asked + timedelta(days=30)
        if first is None or first > limit:
            out[q["qid"]] = "no", _norm(limit), {None}
        else:
            at = max(asked, first)
            out[q["qid"]] = "yes", _norm(at), {x for p, x in proofs if p <= at}
    return out


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
@pytest.mark.parametrize("questions_first", [True, False])
def test_questions_wait_for_their_pages(spark, tmp_path, copy, questions_first):
    folder = tables(copy)
    halves = {
        "questions": (t.questions(spark, folder), "qid % 2"), "pages": (t.dump_pages(spark, folder), "page_id % 2"),
    }
    for run in (0, 1):
        for name, (table, half) in halves.items():
            part = run if (name == "questions") == questions_first else 1 - run
            table.filter(f"{half} = {part}").write.parquet(f"{tmp_path}/{name}/run={run}")
        if run:  # the first half of the questions is delivered again
            halves["questions"][0].filter("qid % 2 = 0").write.parquet(f"{tmp_path}/questions/run=2")
        dirs = [f"{tmp_path}/{x}" for x in ("questions", "pages", "state", "checkpoint")]
        waiting.start_waiting_questions(spark, *dirs).awaitTermination()
    got, want = waiting.read_answers(spark, f"{tmp_path}/state").collect(), expected(folder)
    assert len(got) == len(want) and {status for status, _, _ in want.values()} == {"yes", "no"}
    for row in got:
        status, at, vias = want[row.qid]
        assert (row.status, _norm(row.answered_at)) == (status, at) and row.via in vias, row
