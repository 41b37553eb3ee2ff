"""Raw dump pages: decoding the stored bytes and extracting the data payload.

A dump page is the HTML the network's web front end returns for one term. Its data is
the text of the first ``<code>`` element: node records ``e;...``, relation-type records
``rt;...``, edge records ``r;...`` and ``//`` comments. Everything here is a built-in
Spark expression, so a page never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An opening tag named code, in any letter case, possibly with attributes.
CODE_OPEN = r"(?i)<code(\s[^>]*)?>"

# The text of the first code element: from its opening tag to the first closing tag, or to the end of a page cut short.
CODE_ELEMENT = r"(?is)<code(?:\s[^>]*)?>(.*?)(?:</code>|\z)"

# A tag inside the payload: '<', characters other than '<' and '>', then '>'.
INNER_TAG = r"<[^<>]*>"

# HTML entities decoded in payloads, '&amp;' last so that '&amp;lt;' reads '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]

LATIN1_NAMES = ("iso-8859-1", "iso8859-1", "latin-1", "latin1")
UTF8_NAMES = ("utf-8", "utf8")


def raw_has_code(body: Column) -> Column:
    """True when the raw bytes hold an opening code tag, whatever their charset."""
    return F.coalesce(body.cast("string").rlike(CODE_OPEN), F.lit(False))


def code_flag(pages: DataFrame) -> Column:
    """``raw_has_code`` of raw pages, or the flag that ``read_pages`` noted."""
    return F.col("raw_code") if "raw_code" in pages.columns else raw_has_code(F.col("body"))


def scan_dumps(pages: DataFrame, *kept: str) -> DataFrame:
    """Decode each page body with its declared charset.

    ``utf-8`` or a NULL charset mean UTF-8, ``ISO-8859-1`` means Latin-1 (names compared
    case-insensitively). ``decode_ok`` is false, and ``text`` NULL, when the bytes are not
    valid in that charset. No character is replaced or normalized. Columns named in ``kept`` stay.
    """
    cs = F.lower(F.coalesce(F.col("charset"), F.lit("utf-8")))
    as_utf8 = F.col("body").cast("string")
    latin = cs.isin(*LATIN1_NAMES)
    utf8 = cs.isin(*UTF8_NAMES)
    utf8_ok = utf8 & F.is_valid_utf8(as_utf8)
    text = F.when(latin, F.decode(F.col("body"), "ISO-8859-1")).when(utf8_ok, as_utf8)
    return pages.select(
        "page_id", "term", "rel_id", "direction", "fetched_at", "http_status",
        F.coalesce(latin | utf8_ok, F.lit(False)).alias("decode_ok"),
        text.alias("text"), *kept,
    )


def decode_entities(col: Column) -> Column:
    for entity, char in ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def extract_payload(scanned: DataFrame) -> DataFrame:
    """The text of each decoded page's first code element, tags removed, entities decoded.

    ``has_code`` is false (and ``payload`` NULL) when the page has no code element; an
    empty element gives an empty payload. A bare ``>`` outside a tag stays.
    """
    return _with_payload(scanned.filter(F.col("decode_ok"))).drop("decode_ok")


def _with_payload(scanned: DataFrame) -> DataFrame:
    has = F.col("text").rlike(CODE_ELEMENT)
    inner = F.regexp_extract(F.col("text"), CODE_ELEMENT, 1)
    payload = decode_entities(F.regexp_replace(inner, INNER_TAG, ""))
    return scanned.withColumns({"has_code": has, "payload": F.when(has, payload)}).drop("text")


def read_pages(pages: DataFrame) -> DataFrame:
    """All that ingesting needs of each page, in one pass over the bodies.

    The columns of ``extract_payload`` for every page, with ``decode_ok`` and ``raw_code`` (``raw_has_code`` of the
    body). Pages that don't decode have neither ``has_code`` nor ``payload``.
    """
    return _with_payload(scan_dumps(pages.withColumn("raw_code", raw_has_code(F.col("body"))), "raw_code"))


# Saved dump files are laid out as <folder>/<term>/<rel>.html, where <rel> is a relation
# type id, or "all" for a page of every relation; an "-in" suffix marks two-way pages.
DUMP_FILE = r"/([^/]+)/(all|[0-9]+)(-in)?\.html?$"


def read_dump_files(spark, folder: str, charset: str | None = None) -> DataFrame:
    """Dump pages saved as files under ``folder``, in the columns of the ``dump_pages`` table.

    Files are read with Spark's ``binaryFile`` source, so bodies stay raw bytes until
    ``scan_dumps`` decodes them; term and relation come from the path, the fetch time from
    the file's modification time, and ``charset`` (NULL meaning UTF-8) applies to all.
    Terms in paths are URL-decoded.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.filter(F.col("path").rlike(DUMP_FILE))
    rel = F.regexp_extract("path", DUMP_FILE, 2)
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.url_decode(F.regexp_extract("path", DUMP_FILE, 1)).alias("term"),
        F.when(rel != "all", rel.try_cast("int")).alias("rel_id"),
        F.when(F.regexp_extract("path", DUMP_FILE, 3) == "-in", F.lit("both")).otherwise(F.lit("out")).alias("direction"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.lit(charset).cast("string").alias("charset"),
        F.col("content").alias("body"),
    )
