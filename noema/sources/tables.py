"""Reading the network's tables.

Every table is one Parquet dataset named ``<name>.parquet`` in a folder. Readers select
their columns explicitly so that only those columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS: dict[str, list[str]] = {
    "terms": ["eid", "name", "type", "w", "formated_name"],
    "links": ["rid", "node1", "node2", "type", "w"],
    "dump_pages": ["page_id", "term", "rel_id", "direction", "fetched_at", "http_status", "charset", "body"],
    "questions": ["qid", "term_a", "relation", "term_b", "mode", "asked_at", "session_id"],
    "empty_marks": ["term", "marked_at"],
    "relation_types": ["rtid", "trname", "trgpname", "rthelp"],
}

TYPES: dict[str, dict[str, str]] = {
    "terms": {"eid": "bigint", "name": "string", "type": "int", "w": "bigint", "formated_name": "string"},
    "links": {"rid": "bigint", "node1": "bigint", "node2": "bigint", "type": "int", "w": "int"},
    "dump_pages": {
        "page_id": "bigint", "term": "string", "rel_id": "int", "direction": "string",
        "fetched_at": "timestamp", "http_status": "int", "charset": "string", "body": "binary",
    },
    "questions": {
        "qid": "bigint", "term_a": "string", "relation": "string", "term_b": "string",
        "mode": "int", "asked_at": "timestamp", "session_id": "bigint",
    },
    "empty_marks": {"term": "string", "marked_at": "timestamp"},
    "relation_types": {"rtid": "bigint", "trname": "string", "trgpname": "string", "rthelp": "string"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table with its documented columns and types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    types = TYPES[name]
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in COLUMNS[name]])


def terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "terms")


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links")


def dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_pages")


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def empty_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "empty_marks")


def relation_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relation_types")
