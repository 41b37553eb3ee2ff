"""Turning dump payloads into typed node and edge rows.

Records are found by their leading tag, split at ``;`` and read by the field names of
their section's header line, so pages with short, long or reordered records parse the
same way. When several fetches carry the same node or edge, the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noema.functions import text

NODE_FIELDS = {"eid": "eid", "name": "name", "type": "type", "w": "w", "formated name": "formated_name"}
EDGE_FIELDS = {"rid": "rid", "node1": "node1", "node2": "node2", "type": "type", "w": "w"}

PAGE_COLUMNS = ["page_id", "term", "rel_id", "direction", "fetched_at", "http_status"]


def section_lines(payloads: DataFrame, start: str, tag: str) -> DataFrame:
    """Records of one section: the payload from the first ``start`` on, lines starting with ``tag``.

    One row per kept line with ``line_no`` 0 for the first (the header), then 1, 2, ...
    in payload order, each with its section's ``header``; a trailing carriage return is removed.
    """
    pos = F.instr(F.col("payload"), start)
    section = F.when(pos > 0, F.expr(f"substring(payload, instr(payload, '{start}'))"))
    lines = F.transform(F.split(section, "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))
    kept = F.filter(lines, lambda x: x.startswith(tag))
    cols = [c for c in PAGE_COLUMNS if c in payloads.columns]
    return (
        payloads.filter(F.col("payload").isNotNull())
        .select(*cols, kept.alias("_kept"))
        .select(*cols, F.get("_kept", F.lit(0)).alias("header"), F.posexplode("_kept").alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no").cast("int"))
        .withColumn("is_header", F.col("line_no") == 0)
    )


def node_lines(payloads: DataFrame) -> DataFrame:
    """Node records, from the first ``e;eid`` on; line 0 is the header."""
    return section_lines(payloads, "e;eid", "e;")


def edge_lines(payloads: DataFrame) -> DataFrame:
    """Edge records, from the first ``r;rid`` on; line 0 is the header."""
    return section_lines(payloads, "r;rid", "r;")


def strip_quotes(lines: DataFrame) -> DataFrame:
    """Node lines with the quotes wrapping their fields removed."""
    return lines.withColumn("stripped", text.strip_quotes(F.col("line")))


def integer(field: Column, kind: str = "bigint") -> Column:
    """A trimmed base-10 integer, NULL when the text is not one or does not fit."""
    t = F.trim(field)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(kind))


def _split_by_header(lines: DataFrame, source: str, fields: dict[str, str]) -> DataFrame:
    """Attach the page's header fields and each named field of every data line.

    Adds ``_n`` (number of fields), ``_hn`` (header size) and one raw string column per
    known field name, NULL when the header lacks the name or the line is short.
    """
    header = text.strip_quotes(F.col("header")) if source == "stripped" else F.col("header")
    out = (
        lines.filter(~F.col("is_header"))
        .withColumn("_f", F.split(F.col(source), ";", -1))
        .withColumn("_hf", F.transform(F.split(header, ";", -1), lambda x: F.trim(x)))
        .withColumn("_n", F.size("_f")).withColumn("_hn", F.size("_hf"))
    )
    for name, col in fields.items():
        idx = F.array_position(F.col("_hf"), F.lit(name))
        out = out.withColumn("_raw_" + col, F.when(idx > 0, F.get(F.col("_f"), (idx - 1).cast("int"))))
    return out


def node_records(lines: DataFrame) -> DataFrame:
    """Every node data line read by its page's header, with its fate.

    Columns: page columns, ``line_no``, ``line``, the typed fields and ``reject``:
    NULL when kept, else ``too_many_fields`` or ``bad_id``.
    """
    split = _split_by_header(strip_quotes(lines), "stripped", NODE_FIELDS)
    typed = split.select(
        *[c for c in lines.columns if c not in ("is_header", "header")],
        integer(F.col("_raw_eid")).alias("eid"),
        F.col("_raw_name").alias("name"),
        integer(F.col("_raw_type"), "int").alias("type"),
        integer(F.col("_raw_w")).alias("w"),
        F.col("_raw_formated_name").alias("formated_name"),
        F.when(F.col("_n") > F.col("_hn"), F.lit("too_many_fields"))
        .when(integer(F.col("_raw_eid")).isNull(), F.lit("bad_id"))
        .alias("reject"),
    )
    return typed


def edge_records(lines: DataFrame) -> DataFrame:
    """Every edge data line read by its page's header, with its fate (see ``node_records``)."""
    split = _split_by_header(lines, "line", EDGE_FIELDS)
    ids = [integer(F.col("_raw_" + c)) for c in ("rid", "node1", "node2")] + [integer(F.col("_raw_type"), "int")]
    bad = ids[0].isNull() | ids[1].isNull() | ids[2].isNull() | ids[3].isNull()
    return split.select(
        *[c for c in lines.columns if c not in ("is_header", "header")],
        ids[0].alias("rid"), ids[1].alias("node1"), ids[2].alias("node2"), ids[3].alias("type"),
        integer(F.col("_raw_w"), "int").alias("w"),
        F.when(F.col("_n") > F.col("_hn"), F.lit("too_many_fields")).when(bad, F.lit("bad_id")).alias("reject"),
    )


def _latest(records: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per ``key``: the latest fetch, then the greatest page_id, then its first line."""
    pick = F.max(
        F.struct(
            F.col("fetched_at").alias("_t"), F.col("page_id").alias("_p"), (-F.col("line_no")).alias("_l"),
            *[F.col(v) for v in values],
        )
    ).alias("_w")
    return records.groupBy(key).agg(pick).select(key, *[F.col("_w." + v).alias(v) for v in values])


def parse_nodes(lines: DataFrame, with_fetch_time: bool = False) -> DataFrame:
    """One typed node per eid over all pages, the latest fetch winning.

    ``with_fetch_time`` also returns the winning page's ``fetched_at``, which later merges
    of further pages compare against.
    """
    kept = node_records(lines).filter(F.col("reject").isNull())
    values = ["name", "type", "w", "formated_name", "page_id"] + (["fetched_at"] if with_fetch_time else [])
    return _latest(kept, "eid", values)


def parse_edges(lines: DataFrame) -> DataFrame:
    """One typed edge per rid over all pages, the latest fetch winning."""
    kept = edge_records(lines).filter(F.col("reject").isNull())
    return _latest(kept, "rid", ["node1", "node2", "type", "w", "page_id", "fetched_at"])


def parse_rejects(node_lines_df: DataFrame, edge_lines_df: DataFrame) -> DataFrame:
    """Every node or edge data line the parsers drop, with its reason."""
    cols = ["page_id", "section", "line_no", "line", "reject"]
    nodes = node_records(node_lines_df).filter(F.col("reject").isNotNull()).withColumn("section", F.lit("node"))
    edges = edge_records(edge_lines_df).filter(F.col("reject").isNotNull()).withColumn("section", F.lit("edge"))
    return nodes.select(*cols).unionByName(edges.select(*cols)).withColumnRenamed("reject", "reason")


def find_missing_terms(pages: DataFrame) -> DataFrame:
    """Terms whose good (HTTP 200) pages never hold a code element.

    A server error alone never marks a term missing, and one page with a code element
    clears it.
    """
    from noema.sources.dumps import code_flag

    per_term = pages.groupBy("term").agg(
        F.sum((F.col("http_status") == 200).cast("long")).alias("pages"),
        F.max(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("last_fetched_at"),
        F.max(code_flag(pages).cast("int")).alias("_code"),
    )
    return per_term.filter((F.col("pages") > 0) & (F.col("_code") == 0)).select("term", "pages", "last_fetched_at")
