"""Bookkeeping of page ingestion: outcomes, latest fetches, missing terms, merges, history."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noema import catalog
from noema.operators import inference as inf
from noema.operators import parsing
from noema.sources import dumps

# The bulk export is a snapshot taken at this instant (UTC).
BULK_SNAPSHOT = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
BULK_SNAPSHOT_SECONDS = calendar.timegm(BULK_SNAPSHOT.utctimetuple())

EDGE_VALUES = ["rid", "node1", "node2", "type", "w"]


def page_outcomes(read: DataFrame) -> DataFrame:
    """One audit row per page of ``dumps.read_pages``: outcome and the rows it yields.

    ``outcome`` is the first that applies of ``bad_encoding``, ``server_error``,
    ``no_code``, ``empty`` (no node or edge data line) and ``parsed``. ``nodes_kept`` and
    ``edges_kept`` count the distinct node and edge ids the page itself keeps,
    ``lines_dropped`` its data lines the parsers drop.
    """
    payloads = read.filter("decode_ok")
    nodes = parsing.node_records(parsing.node_lines(payloads))
    edges = parsing.edge_records(parsing.edge_lines(payloads))
    # A page yields one row per id it keeps (a self-loop on a two-way page is listed both
    # as outgoing and incoming but is one edge); dropped lines are counted as lines.
    lines = nodes.select(
        "page_id", F.col("reject").isNull().alias("_kept"), F.lit("node").alias("_sec"), F.col("eid").alias("_id")
    ).unionByName(
        edges.select("page_id", F.col("reject").isNull().alias("_kept"), F.lit("edge").alias("_sec"), F.col("rid").alias("_id"))
    )
    counts = lines.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct(F.when(F.col("_kept") & (F.col("_sec") == "node"), F.col("_id"))).alias("nodes_kept"),
        F.count_distinct(F.when(F.col("_kept") & (F.col("_sec") == "edge"), F.col("_id"))).alias("edges_kept"),
        F.sum((~F.col("_kept")).cast("long")).alias("lines_dropped"),
    )
    outcome = (
        F.when(~F.col("decode_ok"), F.lit("bad_encoding"))
        .when(F.col("http_status") != 200, F.lit("server_error"))
        .when(~F.coalesce(F.col("has_code"), F.lit(False)), F.lit("no_code"))
        .when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("parsed"))
    )
    counted = F.col("outcome").isin("parsed", "empty")
    zero = F.lit(0).cast("bigint")
    return (
        read.drop("payload").join(counts, "page_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "page_id", "term", "rel_id", "direction", "fetched_at", "http_status", "outcome",
            F.when(counted, F.coalesce("nodes_kept", zero)).otherwise(zero).alias("nodes_kept"),
            F.when(counted, F.coalesce("edges_kept", zero)).otherwise(zero).alias("edges_kept"),
            F.when(counted, F.coalesce("lines_dropped", zero)).otherwise(zero).alias("lines_dropped"),
        )
    )


def ingested_pairs(pages: DataFrame) -> DataFrame:
    """``(term, rel_id)`` of every page whose raw body holds a code element."""
    return pages.filter(dumps.code_flag(pages)).select("term", "rel_id").distinct()


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest usable fetch of each (term, rel_id, direction), with its fetch count."""
    payloads = dumps.extract_payload(dumps.scan_dumps(pages))
    usable = payloads.filter((F.col("http_status") == 200) & F.col("has_code"))
    return (
        usable.groupBy("term", "rel_id", "direction")
        .agg(
            F.max(F.struct(F.col("fetched_at").alias("t"), F.col("page_id").alias("p"))).alias("_last"),
            F.count(F.lit(1)).alias("fetch_count"),
        )
        .select("term", "rel_id", "direction", F.col("_last.p").alias("page_id"), F.col("_last.t").alias("fetched_at"), "fetch_count")
    )


def refresh_missing_terms(empty_marks: DataFrame, pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Missing-term list from legacy marks and fetched pages, without terms that now exist."""
    marks = empty_marks.groupBy("term").agg(F.max("marked_at").alias("marked_at"))
    from_pages = parsing.find_missing_terms(pages).select("term", F.lit(True).alias("from_pages"))
    candidates = marks.join(from_pages, "term", "full")
    good = pages.filter(dumps.raw_has_code(F.col("body"))).select("term").distinct()
    named = terms.filter(F.col("name").isNotNull()).select(F.col("name").alias("term")).distinct()
    return (
        candidates.join(good, "term", "left_anti")
        .join(named, "term", "left_anti")
        .select("term", "marked_at", F.coalesce("from_pages", F.lit(False)).alias("from_pages"))
    )


def skip_missing(wanted: DataFrame, missing: DataFrame) -> DataFrame:
    """Drop the wanted terms known not to exist (exact term match)."""
    return wanted.join(missing.select("term").distinct(), "term", "left_anti")


def pending_dumps(nodes: DataFrame, cands: DataFrame, questions: DataFrame, pages: DataFrame, missing: DataFrame) -> DataFrame:
    """The (term, relation) pages still needed to answer every question from pages.

    Wanted: each question's (term_a, H) and, for each first-hop candidate X in the graph,
    (name of X, R). Searches are reduced to distinct ``(A, H, R)`` before the candidate
    lists are read, so repeated questions about a hub read its list once.
    """
    prepared = inf.prepare_questions(nodes, questions).filter(
        (F.col("_status0") == catalog.VALID) & F.col("term_a").isNotNull()
    )
    first = prepared.select(F.col("term_a").alias("term"), F.col("_h").alias("rel_id"))
    searches = prepared.filter(F.col("_a").isNotNull()).select("_a", "_h", F.col("rel_id").alias("_r")).distinct()
    second = searches.join(
        cands.select(F.col("node1").alias("_a"), F.col("type").alias("_h"), "name2"), ["_a", "_h"]
    ).select(F.col("name2").alias("term"), F.col("_r").alias("rel_id"))
    wanted = first.union(second).distinct()
    have = ingested_pairs(pages)
    exact = have.filter(F.col("rel_id").isNotNull())
    any_rel = have.filter(F.col("rel_id").isNull()).select("term").distinct()
    not_ingested = wanted.join(exact, ["term", "rel_id"], "left_anti").join(any_rel, "term", "left_anti")
    return skip_missing(not_ingested, missing)


def answer_gaps(nodes: DataFrame, cands: DataFrame, answers: DataFrame, pages: DataFrame) -> DataFrame:
    """Which negative answers from a page graph are final, and which may only lack pages.

    ``nodes`` and ``cands`` are the page graph and ``answers`` those given from it; only ``no`` and
    ``unknown_term`` answers about two terms count. A (term, relation) is known if it has a usable page
    or the term is known not to exist. Per ``qid``: whether the first hop is known, the distinct
    names among its ``candidates``, how many of them lack the second hop, and ``final`` if nothing is lacking.
    """
    fetched = latest_pages(pages).select("term", "rel_id").distinct()
    exact = fetched.filter("rel_id is not null").withColumn("_exact", F.lit(True))
    whole = fetched.filter("rel_id is null").select("term").union(parsing.find_missing_terms(pages).select("term"))
    whole = whole.distinct().withColumn("_whole", F.lit(True))

    def with_known(wanted: DataFrame) -> DataFrame:
        looked = wanted.join(exact, ["term", "rel_id"], "left").join(whole, "term", "left")
        return looked.withColumn("_known", F.coalesce("_exact", "_whole", F.lit(False))).drop("_exact", "_whole")

    negative = answers.filter(F.col("status").isin(catalog.NO, catalog.UNKNOWN_TERM)).filter("term_a is not null and term_b is not null")
    asked = inf.prepare_questions(nodes, negative).select(
        "qid", F.when(F.col("_a").isNull(), catalog.UNKNOWN_TERM).otherwise(catalog.NO).alias("status"),
        F.col("term_a").alias("term"), F.col("_h").alias("rel_id"), "_a", F.col("rel_id").alias("_r"),
    )
    # Questions about the same search share one pass over its candidates.
    searches = asked.filter("_a is not null").select("_a", F.col("rel_id").alias("_h"), "_r").distinct()
    names = cands.select(F.col("node1").alias("_a"), F.col("type").alias("_h"), F.col("name2").alias("term")).distinct()
    second = with_known(searches.join(names, ["_a", "_h"]).withColumn("rel_id", F.col("_r")))
    counts = second.groupBy("_a", F.col("_h").alias("rel_id"), "_r").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum((~F.col("_known")).cast("long")).alias("missing")
    )
    none = F.lit(0).cast("bigint")
    return (
        with_known(asked).join(counts, ["_a", "rel_id", "_r"], "left")
        .select("qid", "status", F.col("_known").alias("first_hop"),
                F.coalesce("candidates", none).alias("candidates"), F.coalesce("missing", none).alias("missing"))
        .withColumn("final", F.col("first_hop") & (F.col("missing") == 0))
    )


def known_nodes(terms: DataFrame, page_nodes: DataFrame) -> DataFrame:
    """Named bulk nodes upserted with named page nodes; the page name wins."""
    bulk = terms.filter(F.col("name").isNotNull()).select("eid", "name")
    page = page_nodes.filter(F.col("name").isNotNull()).select("eid", F.col("name").alias("_page_name"))
    return bulk.join(page, "eid", "full").select("eid", F.coalesce("_page_name", "name").alias("name"))


def merge_page_edges(bulk_edges: DataFrame, page_edges: DataFrame, known: DataFrame) -> DataFrame:
    """Upsert page edges into the bulk edges by rid.

    Page edges whose endpoints are not known nodes are dropped; a kept page edge replaces
    the bulk edge of its rid (``source`` 'page', ``updated_at`` its fetch time); bulk
    edges absent from pages stay (``source`` 'bulk').
    """
    ids = known.select("eid")
    kept = page_edges.join(ids.withColumnRenamed("eid", "node1"), "node1", "left_semi").join(
        ids.withColumnRenamed("eid", "node2"), "node2", "left_semi"
    )
    page_rows = kept.select(
        "rid", "node1", "node2", "type", "w", F.lit("page").alias("source"), F.col("fetched_at").alias("updated_at")
    )
    bulk_rows = bulk_edges.join(kept.select("rid"), "rid", "left_anti").select(
        "rid", "node1", "node2", "type", "w", F.lit("bulk").alias("source"), F.lit(None).cast("timestamp").alias("updated_at")
    )
    return page_rows.unionByName(bulk_rows)


def page_edge_observations(edge_lines_df: DataFrame) -> DataFrame:
    """Each page's parse of each rid: its first kept line on that page."""
    kept = parsing.edge_records(edge_lines_df).filter(F.col("reject").isNull())
    first = kept.groupBy("page_id", "rid").agg(
        F.min(F.struct("line_no", "node1", "node2", "type", "w", "fetched_at")).alias("_f")
    )
    return first.select(
        "rid", "page_id", F.col("_f.node1").alias("node1"), F.col("_f.node2").alias("node2"),
        F.col("_f.type").alias("type"), F.col("_f.w").alias("w"), F.col("_f.fetched_at").alias("t"),
    )


def edge_weight_history(bulk_edges: DataFrame, page_obs: DataFrame | None) -> DataFrame:
    """Versions of every edge across the bulk snapshot and later page fetches.

    Observations are ordered by time, the bulk snapshot first, then page_id; a version
    starts at each observation whose values differ from the previous one (NULL equals
    NULL) and lasts until the next version starts.
    """
    bulk = bulk_edges.select(
        "rid", "node1", "node2", "type", "w", F.timestamp_seconds(F.lit(BULK_SNAPSHOT_SECONDS)).alias("t"),
        F.lit(0).alias("_order"), F.lit(None).cast("bigint").alias("page_id"), F.lit("bulk").alias("source"),
    )
    obs = bulk
    if page_obs is not None:
        obs = bulk.unionByName(page_obs.select(
            "rid", "node1", "node2", "type", "w", "t", F.lit(1).alias("_order"), "page_id", F.lit("page").alias("source")
        ))
    by_time = Window.partitionBy("rid").orderBy("t", "_order", "page_id")
    vals = ["node1", "node2", "type", "w"]
    same = None
    for v in vals:
        eq = F.col(v).eqNullSafe(F.lag(v).over(by_time))
        same = eq if same is None else same & eq
    changed = F.when(F.lag("t").over(by_time).isNull(), F.lit(1)).when(same, F.lit(0)).otherwise(F.lit(1))
    marked = obs.withColumn("_new", changed).withColumn("version", F.sum("_new").over(by_time).cast("int"))
    starts = marked.filter(F.col("_new") == 1)
    next_start = Window.partitionBy("rid").orderBy("version")
    return starts.select(
        "rid", "version", "node1", "node2", "type", "w",
        F.col("t").alias("valid_from"),
        F.lead("t").over(next_start).alias("valid_to"),
        "source", "page_id",
    )
