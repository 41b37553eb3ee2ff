import pytest

from compare import assert_same, duck_rows
from folders import tables
from noema.plans import graph as jobs

CASES = [
    ("load_bulk_graph", jobs.LOAD_BULK_GRAPH_SQL),
    ("sense_id", jobs.SENSE_ID_SQL),
    ("label_senses", jobs.LABEL_SENSES_SQL),
    ("rank_candidates", jobs.RANK_CANDIDATES_SQL),
    ("validate_questions", jobs.VALIDATE_QUESTIONS_SQL),
    ("resolve_relations", jobs.RESOLVE_RELATIONS_SQL),
    ("resolve_terms", jobs.RESOLVE_TERMS_SQL),
    ("question_dedupe", jobs.QUESTION_DEDUPE_SQL),
    ("out_edges", jobs.OUT_EDGES_SQL),
    ("neighbourhood", jobs.NEIGHBOURHOOD_SQL),
    ("stored_fact_lookup", jobs.STORED_FACT_LOOKUP_SQL),
    ("candidate_fanout", jobs.CANDIDATE_FANOUT_SQL),
    ("question_status_summary", jobs.QUESTION_STATUS_SUMMARY_SQL),
    ("dangling_edges", jobs.DANGLING_EDGES_SQL),
    ("graph_quality_report", jobs.GRAPH_QUALITY_REPORT_SQL),
    ("term_profile", jobs.TERM_PROFILE_SQL),
    ("relation_stats", jobs.RELATION_STATS_SQL),
    ("hub_terms_topk", jobs.HUB_TERMS_TOPK_SQL),
    ("relation_coverage", jobs.RELATION_COVERAGE_SQL),
    ("sense_catalog", jobs.SENSE_CATALOG_SQL),
    ("inverse_gaps", jobs.INVERSE_GAPS_SQL),
    ("symmetric_gaps", jobs.SYMMETRIC_GAPS_SQL),
    ("contradictions", jobs.CONTRADICTIONS_SQL),
    ("complete_inverse_edges", jobs.COMPLETE_INVERSE_EDGES_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, copy, name, sql):
    d = tables(copy)
    df = getattr(jobs, name)(spark, d)
    assert_same(df, sql, d)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, copy):
    d = tables(copy)
    got = {r["type"]: r for r in jobs.approx_distinct_neighbours(spark, d).collect()}
    _, exact = duck_rows(
        "WITH " + jobs.GRAPH_SQL + " SELECT type, count(*), count(DISTINCT node1), count(DISTINCT node2) FROM edges GROUP BY type",
        d,
    )
    assert set(got) == {r[0] for r in exact}
    for t, n, s, tg in exact:
        assert got[t]["edges"] == n
        assert abs(got[t]["est_sources"] - s) <= 0.05 * s
        assert abs(got[t]["est_targets"] - tg) <= 0.05 * tg


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_weight_quantiles_within_rank_error(spark, copy):
    d = tables(copy)
    got = {r["type"]: r for r in jobs.approx_weight_quantiles(spark, d).collect()}
    _, rows = duck_rows(
        "WITH " + jobs.GRAPH_SQL + " SELECT type, list(w ORDER BY w) FROM edges"
        " WHERE w IS NOT NULL AND type IN (5, 6, 7, 8, 9, 10, 17, 24, 25, 26, 28) GROUP BY type",
        d,
    )
    assert set(got) == {r[0] for r in rows}
    for t, ws in rows:
        n = len(ws)
        assert got[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            ranks = [i + 1 for i, x in enumerate(ws) if x == v]
            assert ranks, (t, col, v)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (t, col, v)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, copy):
    d = tables(copy)
    got = {r["node2"]: r["est_count"] for r in jobs.approx_heavy_hitters(spark, d).collect()}
    _, rows = duck_rows("WITH " + jobs.GRAPH_SQL + " SELECT node2, count(*) FROM edges WHERE type = 6 GROUP BY node2", d)
    counts = dict(rows)
    n = sum(counts.values())
    assert len(got) <= 20
    for x, est in got.items():
        assert counts[x] <= est <= counts[x] + 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[19] if len(counts) >= 20 else 0
    for x, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert x in got


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("homonym_answers", jobs.HOMONYM_ANSWERS_SQL),
    ("question_hub_load", jobs.QUESTION_HUB_LOAD_SQL),
])
def test_added_reports_match_sql(spark, copy, name, sql):
    d = tables(copy)
    assert_same(getattr(jobs, name)(spark, d), sql, d)
