from collections import Counter

import pytest

from compare import _norm
from folders import tables
from noema.plans import ingest as jobs
import pages_reference as ref

COPIES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=COPIES)
def case(request, spark):
    d = tables(request.param)
    return spark, d, ref.parse(d)


def rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def norm_all(items):
    return Counter(tuple(_norm(v) for v in t) for t in items)


def test_scan_dumps(case):
    spark, d, r = case
    assert rows(jobs.scan_dumps(spark, d), ["page_id", "decode_ok", "text"]) == norm_all(r["scan"])


def test_extract_payload(case):
    spark, d, r = case
    assert rows(jobs.extract_payload(spark, d), ["page_id", "has_code", "payload"]) == norm_all(r["payload"])


def test_node_and_edge_lines(case):
    spark, d, r = case
    cols = ["page_id", "line_no", "line", "is_header"]
    assert rows(jobs.node_lines(spark, d), cols) == norm_all(r["node_lines"])
    assert rows(jobs.edge_lines(spark, d), cols) == norm_all(r["edge_lines"])


def test_strip_quotes(case):
    spark, d, r = case
    assert rows(jobs.strip_quotes(spark, d), ["page_id", "line_no", "stripped"]) == norm_all(r["stripped"])


def test_parse_nodes(case):
    spark, d, r = case
    best = ref.latest(r["node_rows"], 1)
    expected = [(eid, v[2], v[3], v[4], v[5], v[0][1]) for eid, v in best.items()]
    cols = ["eid", "name", "type", "w", "formated_name", "page_id"]
    assert rows(jobs.parse_nodes(spark, d), cols) == norm_all(expected)


def test_parse_edges(case):
    spark, d, r = case
    best = ref.latest(r["edge_rows"], 1)
    expected = [(rid, v[2], v[3], v[4], v[5], v[0][1], v[6]) for rid, v in best.items()]
    cols = ["rid", "node1", "node2", "type", "w", "page_id", "fetched_at"]
    assert rows(jobs.parse_edges(spark, d), cols) == norm_all(expected)


def test_parse_rejects(case):
    spark, d, r = case
    cols = ["page_id", "section", "line_no", "line", "reason"]
    assert rows(jobs.parse_rejects_report(spark, d), cols) == norm_all(r["rejects"])


def test_ingest_outcomes(case):
    spark, d, r = case
    cols = ["page_id", "outcome", "nodes_kept", "edges_kept", "lines_dropped"]
    assert rows(jobs.ingest_dump_pages(spark, d), cols) == norm_all(r["outcomes"])
    held = [(p, o) for p, o, *_ in r["outcomes"] if o != "parsed"]
    assert rows(jobs.page_quarantine(spark, d), ["page_id", "reason"]) == norm_all(held)


def test_find_missing_terms(case):
    spark, d, _ = case
    expected = [(t, n, last) for t, (n, last) in ref.missing_terms(d).items()]
    assert rows(jobs.find_missing_terms(spark, d), ["term", "pages", "last_fetched_at"]) == norm_all(expected)


def test_dump_files_read_like_the_page_table(spark, tmp_path):
    from noema.operators import parsing
    from noema.sources import dumps
    from test_golden import PAGE

    (tmp_path / "tortue").mkdir()
    (tmp_path / "tortue" / "6.html").write_bytes(PAGE.encode("utf-8"))
    (tmp_path / "sacré de birmanie").mkdir()
    (tmp_path / "sacré de birmanie" / "all-in.html").write_bytes(PAGE.replace("tortue", "chat").encode("latin-1", "replace"))
    (tmp_path / "notes.txt").write_text("not a page")
    pages = dumps.read_dump_files(spark, str(tmp_path), charset="ISO-8859-1")
    got = {(r["term"], r["rel_id"], r["direction"]) for r in pages.collect()}
    assert got == {("tortue", 6, "out"), ("sacré de birmanie", None, "both")}
    payloads = dumps.extract_payload(dumps.scan_dumps(pages))
    assert parsing.parse_edges(parsing.edge_lines(payloads)).count() == 4


def test_pages_cut_short_keep_their_text(spark):
    """The code element of such a page has no closing tag."""
    import datetime as dt

    from noema.operators import parsing
    from noema.sources import dumps
    from test_golden import PAGE

    start, end = PAGE.upper().index("<CODE"), PAGE.upper().index("</CODE>")
    texts = [PAGE[:end], PAGE[:end] + "</code ", "<p><CODE class='x'>a &lt; b</cODe> c", "<code>", "code>x</code>", PAGE[:start]]
    rows = [(i, "tortue", 6, "out", dt.datetime(2026, 3, 1), 200, None, bytearray(t.encode())) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, term string, rel_id int, direction string, fetched_at timestamp, "
                                        "http_status int, charset string, body binary")
    payloads = dumps.extract_payload(dumps.scan_dumps(pages))
    got = {r.page_id: (r.has_code, r.payload) for r in payloads.collect()}
    assert {i: got[i] for i in (2, 3, 4, 5)} == {2: (True, "a < b"), 3: (True, ""), 4: (False, None), 5: (False, None)}
    assert got == {i: ref.payload(t) for i, t in enumerate(texts)}
    edges = parsing.edge_records(parsing.edge_lines(payloads)).filter("reject is null").groupBy("page_id").count()
    assert {r.page_id: r["count"] for r in edges.collect()} == {0: 4, 1: 4}
    assert parsing.parse_nodes(parsing.node_lines(payloads.filter("page_id = 0"))).count() > 0
