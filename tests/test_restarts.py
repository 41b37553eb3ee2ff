import pytest
from folders import tables
from noema.plans import ingest


def rows(df):
    return sorted(map(repr, df.collect()))


def test_parsing_edges_reads_pages_once_and_joins_nothing(spark):
    plan = ingest.parse_edges(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_page_audit_columns(spark):
    assert ingest.ingest_dump_pages(spark, tables("sf0.001")).columns == [
        "page_id", "term", "rel_id", "direction", "fetched_at", "outcome", "nodes_kept", "edges_kept", "lines_dropped"]
