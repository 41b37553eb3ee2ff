"""Jobs over the raw dump pages: decoding, parsing, ingesting and refreshing the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noema import session
from noema.operators import graph as g
from noema.operators import inference as inf
from noema.operators import ingest, parsing
from noema.plans import stored
from noema.plans.common import load_candidates, load_graph, output_dir, write_table
from noema.plans.incremental import ingest_new_pages
from noema.sources import dumps
from noema.sources import tables as t


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.extract_payload(dumps.scan_dumps(t.dump_pages(spark, tables_dir)))


def scan_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page decoded with its declared charset, flagged when its bytes do not decode."""
    return dumps.scan_dumps(t.dump_pages(spark, tables_dir))


def extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data text of each decodable page's first code element."""
    return _payloads(spark, tables_dir).select("page_id", "has_code", "payload")


def node_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node records of every page, header first."""
    return parsing.node_lines(_payloads(spark, tables_dir)).select("page_id", "line_no", "line", "is_header")


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge records of every page, header first."""
    return parsing.edge_lines(_payloads(spark, tables_dir)).select("page_id", "line_no", "line", "is_header")


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node records with the quotes around their fields removed."""
    lines = parsing.node_lines(_payloads(spark, tables_dir))
    return parsing.strip_quotes(lines).select("page_id", "line_no", "stripped")


def parse_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed node per eid over all pages, the latest fetch winning."""
    return parsing.parse_nodes(parsing.node_lines(_payloads(spark, tables_dir)))


def parse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed edge per rid over all pages, the latest fetch winning."""
    return parsing.parse_edges(parsing.edge_lines(_payloads(spark, tables_dir)))


def parse_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node or edge line the parsers drop, with its reason."""
    payloads = _payloads(spark, tables_dir)
    return parsing.parse_rejects(parsing.node_lines(payloads), parsing.edge_lines(payloads))


def find_missing_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms whose good pages say they do not exist."""
    return parsing.find_missing_terms(t.dump_pages(spark, tables_dir))


def ingest_pages(spark: SparkSession, pages: DataFrame, base: str) -> dict[str, DataFrame]:
    """Ingest a set of pages into the tables under ``base``.

    Writes ``pages`` (audit), ``nodes``, ``edges``, ``missing_terms``, ``ingested`` and
    ``quarantine`` (undecodable pages with their bodies).
    """
    # What the bodies say feeds every table below: read them once.
    read = session.pin(dumps.read_pages(pages))
    payloads = read.filter("decode_ok")
    out = {
        "pages": write_table(ingest.page_outcomes(read), f"{base}/pages"),
        "nodes": write_table(parsing.parse_nodes(parsing.node_lines(payloads)), f"{base}/nodes"),
        "edges": write_table(parsing.parse_edges(parsing.edge_lines(payloads)), f"{base}/edges"),
        "missing_terms": write_table(parsing.find_missing_terms(read), f"{base}/missing_terms"),
        "ingested": write_table(ingest.ingested_pairs(read), f"{base}/ingested"),
    }
    bad = read.filter("not decode_ok").select("page_id")
    out["quarantine"] = write_table(pages.join(bad, "page_id", "left_semi"), f"{base}/quarantine")
    return out


def ingest_dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every dump page in one batch; returns one audit row per page."""
    tables = ingest_pages(spark, t.dump_pages(spark, tables_dir), output_dir(spark, "ingest"))
    return tables["pages"].drop("http_status")


def latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable fetch of each page key."""
    return ingest.latest_pages(t.dump_pages(spark, tables_dir))


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that cannot be ingested, with the reason; writes them with their raw bodies."""
    pages = t.dump_pages(spark, tables_dir)
    outcomes = ingest.page_outcomes(session.pin(dumps.read_pages(pages))).filter(F.col("outcome") != "parsed")
    held = outcomes.select("page_id", "term", "rel_id", "fetched_at", "http_status", F.col("outcome").alias("reason"))
    base = output_dir(spark, "page_quarantine")
    held = write_table(held, f"{base}/reasons")
    write_table(pages.join(held.select("page_id", "reason"), "page_id"), f"{base}/pages")
    return held


def refresh_missing_terms(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Recompute the missing-term list and put it in place of the one in ``store``.

    ``store`` is the lasting folder of ``noema.plans.stored``; without it a fresh one is made.
    """
    missing = ingest.refresh_missing_terms(
        t.empty_marks(spark, tables_dir), t.dump_pages(spark, tables_dir), t.terms(spark, tables_dir)
    )
    return stored.replace_missing_terms(spark, store or output_dir(spark, "missing_terms"), missing)


def pending_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (term, relation) pages still to fetch to answer every question from pages."""
    nodes, cands = load_candidates(spark, tables_dir)
    pages = t.dump_pages(spark, tables_dir)
    missing = ingest.refresh_missing_terms(t.empty_marks(spark, tables_dir), pages, t.terms(spark, tables_dir))
    return ingest.pending_dumps(nodes, cands, t.questions(spark, tables_dir), pages, missing)


def merge_pages_into_graph(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert what the pages say into the stored graph; returns the edges now stored.

    ``store`` is the lasting folder of ``noema.plans.stored``: only pages it hasn't taken yet are read, and
    every job on it sees the merged graph. Without it a fresh one is made from the bulk export.
    """
    store = store or output_dir(spark, "merged_graph")
    stored.store_bulk_graph(spark, tables_dir, store)
    return stored.merge_pages(spark, store, t.dump_pages(spark, tables_dir)).edges


def _written_graph(spark: SparkSession, nodes: DataFrame, edges: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    base = output_dir(spark, job)
    nodes = write_table(nodes, f"{base}/nodes")
    return nodes, write_table(g.candidate_table(g.Graph(nodes, edges)), f"{base}/candidates")


def page_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and candidate table of the graph rebuilt out of the dump pages alone."""
    base = output_dir(spark, "page_tables")
    tables = ingest_pages(spark, t.dump_pages(spark, tables_dir), base)
    nodes = tables["nodes"].filter(F.col("name").isNotNull()).select("eid", "name")
    ids = nodes.select("eid")
    edges = (
        tables["edges"]
        .join(ids.withColumnRenamed("eid", "node1"), "node1", "left_semi")
        .join(ids.withColumnRenamed("eid", "node2"), "node2", "left_semi")
        .select(*g.EDGE_COLUMNS)
    )
    return _written_graph(spark, nodes, edges, "page_graph")


def answer_questions_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every question from the graph rebuilt out of the dump pages alone."""
    answers = inf.answer_questions(*page_graph(spark, tables_dir), t.questions(spark, tables_dir))
    return write_table(answers, f"{output_dir(spark, 'page_answers')}/answers")


def page_answer_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which negative answers drawn from the pages are final, and which may change with more pages."""
    nodes, cands = page_graph(spark, tables_dir)
    answers = inf.answer_questions(nodes, cands, t.questions(spark, tables_dir))
    return ingest.answer_gaps(nodes, cands, answers, t.dump_pages(spark, tables_dir))


def answer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions whose verdict or proof changes when the graph is refreshed from pages."""
    questions = t.questions(spark, tables_dir)
    nodes, cands = load_candidates(spark, tables_dir, questions)
    old = inf.answer_questions(nodes, cands, questions)
    store = output_dir(spark, "refreshed_graph")
    stored.store_bulk_graph(spark, tables_dir, store)
    refreshed = stored.merge_new_pages(spark, store, t.dump_pages(spark, tables_dir), 0, questions)
    new = inf.answer_questions(*refreshed, questions)
    o = old.select("qid", *[F.col(c).alias("old_" + c) for c in ("status", "proof", "via", "via_rank")])
    n = new.select("qid", *[F.col(c).alias("new_" + c) for c in ("status", "proof", "via", "via_rank")])
    same = None
    for c in ("status", "proof", "via", "via_rank"):
        eq = F.col("old_" + c).eqNullSafe(F.col("new_" + c))
        same = eq if same is None else same & eq
    return o.join(n, "qid").filter(~same).select(
        "qid", "old_status", "new_status", "old_via", "new_via",
        F.col("old_via_rank").alias("old_rank"), F.col("new_via_rank").alias("new_rank"),
    )


def edge_weight_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Versions of every edge across the bulk snapshot and the page fetches.

    New pages are merged into the history kept in ``store``, the lasting folder of ``noema.plans.stored``;
    without it a fresh one is made from the bulk export.
    """
    store = store or output_dir(spark, "edge_history")
    stored.store_bulk_graph(spark, tables_dir, store)
    ingest_new_pages(spark, t.dump_pages(spark, tables_dir), f"{store}/pages")
    return stored.edge_history(spark, store)


# Text copies are ';'-separated with a header; every value is quoted so that spaces,
# ';', quotes and the strings 'null' or 'NaN' survive, and an unquoted empty field is NULL.
TEXT_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "encoding": "UTF-8",
}

NODE_DDL = "eid BIGINT, name STRING"
EDGE_DDL = "rid BIGINT, node1 BIGINT, node2 BIGINT, type INT, w INT"


def write_graph(nodes: DataFrame, edges: DataFrame, path: str, fmt: str) -> None:
    """Save the graph as Parquet or as ';'-separated text with a header, under a new ``path``."""
    for name, df in (("nodes", nodes), ("edges", edges)):
        writer = df.write
        if fmt == "text":
            writer.options(**TEXT_OPTIONS).csv(f"{path}/{name}")
        else:
            writer.parquet(f"{path}/{name}")


def read_graph(spark: SparkSession, path: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    """Read a saved graph back with its fixed schemas."""
    out = []
    for name, ddl in (("nodes", NODE_DDL), ("edges", EDGE_DDL)):
        reader = spark.read.schema(ddl)
        if fmt == "text":
            out.append(reader.options(**TEXT_OPTIONS).csv(f"{path}/{name}"))
        else:
            out.append(reader.parquet(f"{path}/{name}"))
    return out[0], out[1]


def graph_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean graph as text and as Parquet, read both back; return the text edges."""
    graph = load_graph(spark, tables_dir)
    base = output_dir(spark, "roundtrip")
    for fmt in ("text", "parquet"):
        write_graph(graph.nodes, graph.edges, f"{base}/{fmt}", fmt)
    _, edges = read_graph(spark, f"{base}/text", "text")
    return edges
