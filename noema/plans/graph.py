"""Jobs over the bulk graph: loading and validating it, lookups, and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noema.operators import graph as g
from noema.operators import inference as inf
from noema.operators import lookups, quality, sketches
from noema.plans.common import load_candidates, load_graph, output_dir, write_table
from noema.plans.inference import ANSWERS_SQL, GRAPH_SQL
from noema.sources import tables as t

NODE_SCHEMA = {"eid": "bigint", "name": "string"}
EDGE_SCHEMA = {"rid": "bigint", "node1": "bigint", "node2": "bigint", "type": "int", "w": "int"}


def _typed(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(tp).alias(c) for c, tp in schema.items()])


def load_bulk_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the bulk export and write the clean graph every inference job reads.

    Writes ``nodes`` and ``edges`` with explicit schemas, ``quarantine`` (dropped links and
    why) and ``report`` (repeated rid rows); returns the kept edges with both names.
    """
    terms, links = t.terms(spark, tables_dir), t.links(spark, tables_dir)
    base = output_dir(spark, "bulk_graph")
    classified = write_table(quality.classify_links(terms, links), f"{base}/classified")
    named = write_table(quality.named_graph_edges(classified), f"{base}/edges_named")
    write_table(_typed(named, EDGE_SCHEMA), f"{base}/edges")
    write_table(_typed(g.clean_nodes(terms), NODE_SCHEMA), f"{base}/nodes")
    write_table(quality.quarantine_reasons(classified), f"{base}/quarantine")
    per_rid = links.groupBy("rid").agg(F.count(F.lit(1)).alias("_n"))
    report = per_rid.agg(
        F.sum("_n").alias("links_rows"),
        F.count(F.lit(1)).alias("distinct_rids"),
        F.sum(F.col("_n") - 1).alias("repeated_rid_rows"),
    )
    write_table(report, f"{base}/report")
    return named.select("rid", "node1", "node2", "type", "w", "name1", "name2")


def _nodes_edges(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    graph = load_graph(spark, tables_dir)
    return graph.nodes, graph.edges


def label_senses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named node with its readable sense label."""
    return g.label_senses(g.clean_nodes(t.terms(spark, tables_dir))).select("eid", "name", "label")


def sense_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named node with the id of the node naming its sense, and its base word."""
    return quality.sense_ids(g.clean_nodes(t.terms(spark, tables_dir)))


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with its rank among the edges of the same source and type."""
    _, cands = load_candidates(spark, tables_dir)
    return cands.select("rid", "node1", "type", "node2", "w", "rank")


def validate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct question flagged valid, invalid_relation or invalid_mode, with its relation id."""
    return inf.validate_questions(t.questions(spark, tables_dir)).select("qid", "rel_id", "status")


def resolve_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed relation string with its catalogue id and number of questions."""
    return lookups.resolve_relations(t.questions(spark, tables_dir))


def resolve_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed term with the node it resolves to and its number of homonyms."""
    return lookups.resolve_terms(g.clean_nodes(t.terms(spark, tables_dir)), t.questions(spark, tables_dir))


def question_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical questions asked several times."""
    return lookups.question_dedupe(t.questions(spark, tables_dir))


def out_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored r_isa, r_has_part and r_lieu-1 edges of every term asked about."""
    nodes, edges = _nodes_edges(spark, tables_dir)
    return lookups.out_edges(nodes, edges, t.questions(spark, tables_dir))


def neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All edges touching the terms fetched with two-way dump pages."""
    nodes, edges = _nodes_edges(spark, tables_dir)
    pages = t.dump_pages(spark, tables_dir).filter(F.col("direction") == "both").select("term")
    return lookups.neighbourhood(nodes, edges, pages)


def stored_fact_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid question's fact is itself stored."""
    questions = t.questions(spark, tables_dir)
    nodes, cands = load_candidates(spark, tables_dir, questions)
    return lookups.stored_fact_lookup(nodes, cands, questions)


def candidate_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-hop fan-out of each valid question and the rank of its proof."""
    questions = t.questions(spark, tables_dir)
    nodes, cands = load_candidates(spark, tables_dir, questions)
    answers = inf.answer_questions(nodes, cands, questions)
    return lookups.candidate_fanout(nodes, cands, questions, answers)


def question_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers counted by mode and status."""
    questions = t.questions(spark, tables_dir)
    nodes, cands = load_candidates(spark, tables_dir, questions)
    return lookups.question_status_summary(inf.answer_questions(nodes, cands, questions))


def suggest_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node suggestions for questions rejected as unknown_term."""
    nodes = g.clean_nodes(t.terms(spark, tables_dir))
    return lookups.suggest_terms(nodes, inf.unknown_terms(nodes, t.questions(spark, tables_dir)))


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk links whose source or target is not a usable node."""
    return quality.dangling_edges(quality.classify_links(t.terms(spark, tables_dir), t.links(spark, tables_dir)))


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by several nodes, exactly or up to case, accents and spacing."""
    return quality.duplicate_names(g.clean_nodes(t.terms(spark, tables_dir)))


def graph_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named data-quality counts of the bulk export."""
    return quality.graph_quality_report(t.terms(spark, tables_dir), t.links(spark, tables_dir))


def term_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees, relation types, false edges and heaviest edge of every node."""
    nodes, edges = _nodes_edges(spark, tables_dir)
    return quality.term_profile(nodes, edges)


def relation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts, distinct endpoints and weight spread of every relation type."""
    _, edges = _nodes_edges(spark, tables_dir)
    return quality.relation_stats(edges, t.relation_types(spark, tables_dir))


def hub_terms_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty terms with the most outgoing edges of each catalogue relation."""
    nodes, edges = _nodes_edges(spark, tables_dir)
    return quality.hub_terms_topk(nodes, edges)


def relation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published relation type: accepted by inference, edges, questions."""
    _, edges = _nodes_edges(spark, tables_dir)
    return quality.relation_coverage(t.relation_types(spark, tables_dir), edges, t.questions(spark, tables_dir))


def sense_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polysemy per base word."""
    return quality.sense_catalog(g.clean_nodes(t.terms(spark, tables_dir)))


def inverse_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive taxonomy and part-whole edges without their positive inverse."""
    _, edges = _nodes_edges(spark, tables_dir)
    return quality.inverse_gaps(edges)


def symmetric_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive synonym and antonym edges stored one way only."""
    _, edges = _nodes_edges(spark, tables_dir)
    return quality.symmetric_gaps(edges)


def contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs both synonym and antonym, and facts stored with both signs."""
    graph = g.build_graph(t.terms(spark, tables_dir), quality.disputed_links(t.links(spark, tables_dir)))
    return quality.contradictions(graph.edges)


def complete_inverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the missing inverse edges and append them to a copy of the edge table.

    Returns the new edges; the completed edge table, with an ``origin`` marker, is written
    under the shared folder.
    """
    _, edges = _nodes_edges(spark, tables_dir)
    new = write_table(quality.complete_inverse_edges(edges), f"{output_dir(spark, 'inverse_edges')}/new_edges")
    completed = edges.select(*g.EDGE_COLUMNS, F.lit("bulk").alias("origin"), F.lit(None).cast("bigint").alias("derived_from")).unionByName(
        new.select(F.lit(None).cast("bigint").alias("rid"), "node1", "node2", "type", "w", F.lit("inverse").alias("origin"), "derived_from")
    )
    write_table(completed, f"{output_dir(spark, 'inverse_edges')}/edges")
    return new


def approx_distinct_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct sources and targets per relation type."""
    _, edges = _nodes_edges(spark, tables_dir)
    return sketches.approx_distinct_neighbours(edges)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched weight percentiles per catalogue relation."""
    _, edges = _nodes_edges(spark, tables_dir)
    return sketches.approx_weight_quantiles(edges)


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most shared generics."""
    _, edges = _nodes_edges(spark, tables_dir)
    return sketches.heavy_hitters(edges)


# Reference SQL (DuckDB dialect) stating what each job returns, over the raw tables.

LOAD_BULK_GRAPH_SQL = "WITH " + GRAPH_SQL + """
SELECT e.rid, e.node1, e.node2, e.type, e.w, n1.name AS name1, n2.name AS name2
FROM edges e JOIN nodes n1 ON n1.eid = e.node1 JOIN nodes n2 ON n2.eid = e.node2
"""

SENSE_ID_SQL = """
SELECT eid, TRY_CAST(NULLIF(regexp_extract(name, '>([0-9]+)', 1), '') AS BIGINT) AS sense_id,
       split_part(name, '>', 1) AS base
FROM terms WHERE name IS NOT NULL
"""

LABEL_SENSES_SQL = """
WITH s AS (
  SELECT eid, name, TRY_CAST(NULLIF(regexp_extract(name, '>([0-9]+)', 1), '') AS BIGINT) AS sid
  FROM terms WHERE name IS NOT NULL
)
SELECT s.eid, s.name,
  coalesce((SELECT split_part(s.name, '>', 1) || '>(' || t.name || ')' FROM terms t
            WHERE t.eid = s.sid AND t.name IS NOT NULL), s.name) AS label
FROM s
"""

RANK_CANDIDATES_SQL = "WITH " + GRAPH_SQL + """
SELECT rid, node1, type, node2, w, CAST(rk AS BIGINT) AS rank FROM ranked
"""

VALIDATE_QUESTIONS_SQL = "WITH " + GRAPH_SQL + """,
q AS (SELECT DISTINCT qid, relation, mode FROM questions)
SELECT q.qid, c.rel_id,
  CASE WHEN c.rel_id IS NULL THEN 'invalid_relation'
       WHEN q.mode IS NULL OR q.mode NOT IN (1, 2, 3) THEN 'invalid_mode' ELSE 'valid' END AS status
FROM q LEFT JOIN catalogue c ON c.relation = q.relation
"""

RESOLVE_RELATIONS_SQL = "WITH " + GRAPH_SQL + """
SELECT q.relation, any_value(c.rel_id) AS rel_id, count(DISTINCT q.qid) AS questions
FROM questions q LEFT JOIN catalogue c ON c.relation = q.relation
WHERE q.relation IS NOT NULL
GROUP BY q.relation
"""

RESOLVE_TERMS_SQL = """
WITH t AS (SELECT term_a AS term FROM questions UNION SELECT term_b FROM questions)
SELECT t.term,
  (SELECT min(eid) FROM terms n WHERE n.name = t.term) AS eid,
  (SELECT count(*) FROM terms n WHERE n.name = t.term) AS homonyms
FROM t WHERE t.term IS NOT NULL
"""

QUESTION_DEDUPE_SQL = """
WITH q AS (SELECT * FROM questions QUALIFY row_number() OVER (PARTITION BY qid) = 1)
SELECT term_a, relation, term_b, mode, count(*) AS asks, min(qid) AS first_qid,
       min(asked_at) AS first_asked_at, count(DISTINCT session_id) AS sessions
FROM q GROUP BY term_a, relation, term_b, mode
"""

OUT_EDGES_SQL = "WITH " + GRAPH_SQL + """,
t AS (SELECT DISTINCT term_a AS term, (SELECT min(eid) FROM nodes n WHERE n.name = q.term_a) AS eid
      FROM questions q WHERE term_a IS NOT NULL)
SELECT t.term, e.type AS rel_id, e.rid, e.node2, e.w
FROM t JOIN edges e ON e.node1 = t.eid WHERE e.type IN (6, 9, 28)
"""

NEIGHBOURHOOD_SQL = "WITH " + GRAPH_SQL + """,
t AS (SELECT DISTINCT term, (SELECT min(eid) FROM nodes n WHERE n.name = p.term) AS eid
      FROM dump_pages p WHERE direction = 'both')
SELECT t.term, e.rid, e.node1, e.node2, e.type, e.w,
       CASE WHEN e.node1 = t.eid THEN 'out' ELSE 'in' END AS direction
FROM t JOIN edges e ON e.node1 = t.eid OR e.node2 = t.eid
"""

STORED_FACT_LOOKUP_SQL = "WITH " + GRAPH_SQL + """,
q AS (
  SELECT DISTINCT q.qid, q.term_b, c.rel_id, (SELECT min(eid) FROM nodes n WHERE n.name = q.term_a) AS a
  FROM questions q JOIN catalogue c ON c.relation = q.relation
  WHERE q.mode IN (1, 2, 3)
),
hits AS (
  SELECT q.qid, r.rid, r.w FROM q JOIN ranked r ON r.node1 = q.a AND r.type = q.rel_id AND r.name2 = q.term_b
  QUALIFY row_number() OVER (PARTITION BY q.qid ORDER BY r.w DESC NULLS LAST, r.rid) = 1
)
SELECT q.qid, h.qid IS NOT NULL AS stored, h.rid, h.w FROM q LEFT JOIN hits h ON h.qid = q.qid
WHERE q.a IS NOT NULL
"""

CANDIDATE_FANOUT_SQL = "WITH answers AS (" + ANSWERS_SQL + "), " + GRAPH_SQL + """,
q AS (
  SELECT DISTINCT q.qid, q.mode, CASE WHEN q.mode = 1 THEN 6 WHEN q.mode = 2 THEN 8 ELSE c.rel_id END AS h,
         (SELECT min(eid) FROM nodes n WHERE n.name = q.term_a) AS a
  FROM questions q JOIN catalogue c ON c.relation = q.relation
  WHERE q.mode IN (1, 2, 3)
)
SELECT q.qid, q.mode, (SELECT count(*) FROM edges e WHERE e.node1 = q.a AND e.type = q.h) AS candidates,
       (SELECT a.via_rank FROM answers a WHERE a.qid = q.qid AND a.status = 'yes') AS proved_rank
FROM q WHERE q.a IS NOT NULL
"""

QUESTION_STATUS_SUMMARY_SQL = "WITH answers AS (" + ANSWERS_SQL + """)
SELECT mode, status, count(*) AS questions,
  count(*) FILTER (WHERE status = 'yes' AND via_label <> via) AS labelled,
  avg(via_rank) FILTER (WHERE status = 'yes') AS mean_rank,
  max(via_rank) FILTER (WHERE status = 'yes') AS max_rank
FROM answers GROUP BY mode, status
"""

DANGLING_EDGES_SQL = """
WITH l AS (SELECT DISTINCT rid, node1, node2, type, w FROM links),
f AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM terms t WHERE t.eid = l.node1 AND t.name IS NOT NULL) AS ok1,
    EXISTS (SELECT 1 FROM terms t WHERE t.eid = l.node2 AND t.name IS NOT NULL) AS ok2,
    EXISTS (SELECT 1 FROM terms t WHERE t.eid = l.node1) AS k1,
    EXISTS (SELECT 1 FROM terms t WHERE t.eid = l.node2) AS k2
  FROM l
)
SELECT rid, node1, node2, type, w,
  CASE WHEN NOT ok1 AND NOT ok2 THEN 'both' WHEN NOT ok1 THEN 'node1' ELSE 'node2' END AS missing,
  (ok1 OR k1) AND (ok2 OR k2) AS unnamed
FROM f WHERE NOT ok1 OR NOT ok2
"""

GRAPH_QUALITY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT rid, node1, node2, type, w FROM links),
named AS (SELECT eid FROM terms WHERE name IS NOT NULL),
trip AS (SELECT node1, node2, type, count(*) AS n FROM l GROUP BY ALL),
nm AS (SELECT name, count(*) AS n FROM terms WHERE name IS NOT NULL GROUP BY name)
SELECT * FROM (VALUES
  ('links_rows', (SELECT count(*) FROM links)),
  ('distinct_rids', (SELECT count(*) FROM l)),
  ('repeated_rows', (SELECT count(*) FROM links) - (SELECT count(*) FROM l)),
  ('dangling', (SELECT count(*) FROM l WHERE node1 NOT IN (SELECT eid FROM named) OR node2 NOT IN (SELECT eid FROM named))),
  ('self_loops', (SELECT count(*) FROM l WHERE node1 = node2)),
  ('null_w', (SELECT count(*) FROM l WHERE w IS NULL)),
  ('negative_w', (SELECT count(*) FROM l WHERE w < 0)),
  ('non_catalogue', (SELECT count(*) FROM l WHERE type NOT IN (5, 6, 7, 8, 9, 10, 17, 24, 25, 26, 28))),
  ('shared_triples', (SELECT coalesce(sum(n), 0) FROM trip WHERE n > 1)),
  ('terms_rows', (SELECT count(*) FROM terms)),
  ('null_names', (SELECT count(*) FROM terms WHERE name IS NULL)),
  ('shared_names', (SELECT coalesce(sum(n), 0) FROM nm WHERE n > 1))
) v("check", value)
"""

TERM_PROFILE_SQL = "WITH " + GRAPH_SQL + """
SELECT n.eid, n.name,
  (SELECT count(*) FROM edges e WHERE e.node1 = n.eid) AS out_edges,
  (SELECT count(*) FROM edges e WHERE e.node2 = n.eid) AS in_edges,
  (SELECT count(DISTINCT type) FROM edges e WHERE e.node1 = n.eid) AS out_types,
  (SELECT count(*) FROM edges e WHERE e.node1 = n.eid AND e.w < 0) AS negative_out,
  (SELECT max(w) FROM edges e WHERE e.node1 = n.eid) AS max_out_w
FROM nodes n
"""

RELATION_STATS_SQL = "WITH " + GRAPH_SQL + """
SELECT e.type, any_value(rt.trname) AS trname, count(*) AS edges, count(DISTINCT node1) AS sources,
  count(DISTINCT node2) AS targets, count(*) FILTER (WHERE w < 0) AS negative,
  count(*) FILTER (WHERE w IS NULL) AS null_w, min(w) AS min_w, max(w) AS max_w, avg(w) AS mean_w
FROM edges e LEFT JOIN relation_types rt ON rt.rtid = e.type
GROUP BY e.type
"""

HUB_TERMS_TOPK_SQL = "WITH " + GRAPH_SQL + """,
d AS (SELECT type, node1 AS eid, count(*) AS edges FROM edges
      WHERE type IN (5, 6, 7, 8, 9, 10, 17, 24, 25, 26, 28) GROUP BY ALL)
SELECT d.type, CAST(row_number() OVER (PARTITION BY d.type ORDER BY d.edges DESC, d.eid) AS INTEGER) AS rank,
       d.eid, n.name, d.edges
FROM d JOIN nodes n ON n.eid = d.eid
QUALIFY rank <= 20
"""

RELATION_COVERAGE_SQL = "WITH " + GRAPH_SQL + """
SELECT rt.rtid, rt.trname,
  EXISTS (SELECT 1 FROM catalogue c WHERE c.relation = rt.trname AND c.rel_id = rt.rtid) AS in_catalogue,
  (SELECT count(*) FROM edges e WHERE e.type = rt.rtid) AS edges,
  (SELECT count(DISTINCT qid) FROM questions q WHERE q.relation = rt.trname) AS questions
FROM relation_types rt
"""

SENSE_CATALOG_SQL = """
WITH n AS (SELECT eid, name FROM terms WHERE name IS NOT NULL),
s AS (SELECT eid, split_part(name, '>', 1) AS base,
             TRY_CAST(NULLIF(regexp_extract(name, '>([0-9]+)', 1), '') AS BIGINT) AS sid FROM n)
SELECT base, count(*) AS senses,
  count(*) FILTER (WHERE sid IN (SELECT eid FROM n)) AS resolved,
  (SELECT count(*) FROM n WHERE n.name = s.base) AS plain
FROM s WHERE sid IS NOT NULL GROUP BY base
"""

INVERSE_GAPS_SQL = "WITH " + GRAPH_SQL + """,
inv(t, i) AS (VALUES (6, 8), (8, 6), (9, 10), (10, 9))
SELECT e.rid, e.node1, e.node2, e.type, inv.i AS inverse_type
FROM edges e JOIN inv ON inv.t = e.type
WHERE e.w > 0 AND NOT EXISTS (
  SELECT 1 FROM edges b WHERE b.node1 = e.node2 AND b.node2 = e.node1 AND b.type = inv.i AND b.w > 0)
"""

SYMMETRIC_GAPS_SQL = "WITH " + GRAPH_SQL + """
SELECT e.rid, e.node1, e.node2, e.type FROM edges e
WHERE e.type IN (5, 7) AND e.w > 0 AND e.node1 <> e.node2 AND NOT EXISTS (
  SELECT 1 FROM edges b WHERE b.node1 = e.node2 AND b.node2 = e.node1 AND b.type = e.type AND b.w > 0)
"""

CONTRADICTIONS_SQL = "WITH " + GRAPH_SQL + """
SELECT 'syn_anto' AS kind, node1, node2, CAST(NULL AS INTEGER) AS type, count(DISTINCT rid) AS rids,
       min(w) AS min_w, max(w) AS max_w
FROM edges WHERE type IN (5, 7) AND w > 0
GROUP BY node1, node2 HAVING count(DISTINCT type) = 2
UNION ALL
SELECT 'sign', node1, node2, type, count(DISTINCT rid), min(w), max(w)
FROM edges GROUP BY node1, node2, type
HAVING count(DISTINCT rid) >= 2 AND min(w) < 0 AND max(w) > 0
"""

COMPLETE_INVERSE_EDGES_SQL = "WITH " + GRAPH_SQL + """,
inv(t, i) AS (VALUES (6, 8), (8, 6), (9, 10), (10, 9)),
p AS (
  SELECT e.node2 AS node1, e.node1 AS node2, inv.i AS type, e.w, e.rid AS derived_from
  FROM edges e JOIN inv ON inv.t = e.type
  WHERE NOT EXISTS (SELECT 1 FROM edges b WHERE b.node1 = e.node2 AND b.node2 = e.node1 AND b.type = inv.i)
)
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY node1, node2, type ORDER BY w DESC NULLS LAST, derived_from) = 1
"""


def homonym_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions on shared names, answered once per node carrying the name."""
    questions = t.questions(spark, tables_dir)
    nodes, cands = load_candidates(spark, tables_dir, questions)
    return lookups.homonym_answers(nodes, cands, questions)


def question_hub_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start term, the questions, searches and candidate rows its questions cost."""
    questions = t.questions(spark, tables_dir)
    nodes, cands = load_candidates(spark, tables_dir, questions)
    return lookups.question_hub_load(nodes, cands, questions)


HOMONYM_ANSWERS_SQL = "WITH " + GRAPH_SQL + """,
q AS (
  SELECT DISTINCT q.qid, q.term_a, q.term_b, c.rel_id, CASE WHEN q.mode = 1 THEN 6 WHEN q.mode = 2 THEN 8 ELSE c.rel_id END AS h
  FROM questions q JOIN catalogue c ON c.relation = q.relation WHERE q.mode IN (1, 2, 3)
),
per_node AS (
  SELECT q.*, n.eid FROM q JOIN nodes n ON n.name = q.term_a
  WHERE (SELECT count(*) FROM nodes m WHERE m.name = q.term_a) >= 2
),
proofs AS (
  SELECT p.qid, p.eid, r.rk, r.name2, CASE WHEN r.name2 = p.term_b THEN 'direct' ELSE 'two_hop' END AS proof
  FROM per_node p JOIN ranked r ON r.node1 = p.eid AND r.type = p.h
  WHERE r.name2 = p.term_b OR EXISTS (
    SELECT 1 FROM ranked r2 WHERE r2.node1 = r.node2 AND r2.type = p.rel_id AND r2.name2 = p.term_b)
  QUALIFY row_number() OVER (PARTITION BY p.qid, p.eid ORDER BY r.rk) = 1
),
answered AS (
  SELECT p.qid, p.eid, CASE WHEN b.qid IS NULL THEN 'no' ELSE 'yes' END AS status, b.proof, b.name2 AS via,
         CAST(b.rk AS BIGINT) AS via_rank
  FROM per_node p LEFT JOIN proofs b ON b.qid = p.qid AND b.eid = p.eid
)
SELECT a.*, (a.status = f.status AND a.via IS NOT DISTINCT FROM f.via) AS agrees
FROM answered a JOIN (SELECT * FROM answered QUALIFY row_number() OVER (PARTITION BY qid ORDER BY eid) = 1) f ON f.qid = a.qid
"""

QUESTION_HUB_LOAD_SQL = "WITH " + GRAPH_SQL + """,
q AS (
  SELECT DISTINCT q.qid, q.term_b, c.rel_id AS r, CASE WHEN q.mode = 1 THEN 6 WHEN q.mode = 2 THEN 8 ELSE c.rel_id END AS h,
         (SELECT min(eid) FROM nodes n WHERE n.name = q.term_a) AS a
  FROM questions q JOIN catalogue c ON c.relation = q.relation WHERE q.mode IN (1, 2, 3)
),
s AS (
  SELECT DISTINCT a, h, r, term_b AS b FROM q WHERE a IS NOT NULL AND term_b IS NOT NULL
),
sized AS (
  SELECT a,
    (SELECT count(*) FROM edges e WHERE e.node1 = s.a AND e.type = s.h) AS o,
    (SELECT count(*) FROM ranked e WHERE e.type = s.r AND e.name2 = s.b) + (SELECT count(*) FROM nodes n WHERE n.name = s.b) AS i
  FROM s
)
SELECT n.eid, n.name, (SELECT count(*) FROM q WHERE q.a = n.eid) AS questions,
  coalesce((SELECT count(*) FROM sized WHERE sized.a = n.eid), 0) AS searches,
  coalesce((SELECT sum(o) FROM sized WHERE sized.a = n.eid), 0) AS list_rows,
  coalesce((SELECT sum(least(o, i)) FROM sized WHERE sized.a = n.eid), 0) AS searched_rows
FROM nodes n WHERE n.eid IN (SELECT a FROM q)
"""
