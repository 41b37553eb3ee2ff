"""Questions that wait for the pages that prove them.

Questions and pages arrive as two streams of files, taken by one Structured Streaming query.
Each micro-batch writes what it brings: its questions, the facts its pages tell, and the earliest
proof of each question that the new rows make possible, joined to what earlier batches left. A
batch is committed once (``commits.BatchLog``), so a restart neither loses nor repeats anything,
and waiting questions live in tables rather than in the memory of executors.

A proof counts from the time its pages were fetched. Answers therefore don't depend on the order
of arrival: a page that comes in late can still prove a question that had been given up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noema import catalog, session
from noema.operators import ingest, parsing
from noema.operators.inference import validate_questions
from noema.sources import dumps
from noema.streaming.commits import BatchLog
from noema.streaming.pages import PAGE_DDL
from noema.streaming.questions import QUESTION_DDL

SEARCH = ["a", "h", "r", "b"]


def page_facts(pages: DataFrame) -> DataFrame:
    """``source, type, target, since``: edges between nodes that their own page names.

    ``since`` is the earliest fetch that tells the fact. Only relations of the catalogue count.
    """
    payloads = session.pin(dumps.extract_payload(dumps.scan_dumps(pages)))
    lines = parsing.node_records(parsing.node_lines(payloads)).filter("reject is null")
    names = lines.groupBy("page_id", "eid").agg(F.min_by("name", "line_no").alias("name")).filter("name is not null")
    edges = ingest.page_edge_observations(parsing.edge_lines(payloads)).filter(F.col("type").isin(catalog.catalogue_ids()))
    source = names.select("page_id", F.col("eid").alias("node1"), F.col("name").alias("source"))
    target = names.select("page_id", F.col("eid").alias("node2"), F.col("name").alias("target"))
    told = edges.join(source, ["page_id", "node1"]).join(target, ["page_id", "node2"])
    return told.groupBy("source", "type", "target").agg(F.min("t").alias("since"))


def searches(questions: DataFrame) -> DataFrame:
    """``qid, asked_at, a, h, r, b`` of every valid question with a first term, each once."""
    valid = validate_questions(questions).filter((F.col("status") == catalog.VALID) & F.col("term_a").isNotNull())
    asked = questions.groupBy("qid").agg(F.min("asked_at").alias("asked_at"))
    return valid.join(asked, "qid").select(
        "qid", "asked_at", F.col("term_a").alias("a"), catalog.first_hop_relation(F.col("mode"), F.col("rel_id")).alias("h"),
        F.col("rel_id").alias("r"), F.col("term_b").alias("b"),
    )


def _earliest(found: DataFrame) -> DataFrame:
    return found.groupBy(*SEARCH).agg(F.min_by("via", "proved_at").alias("via"), F.min("proved_at").alias("proved_at"))


def direct_proofs(asked: DataFrame, facts: DataFrame) -> DataFrame:
    """``a, h, r, b, via, proved_at`` of the searches that a single fact settles."""
    known = facts.toDF("a", "h", "b", "proved_at")
    return asked.join(known, ["a", "h", "b"]).select(*SEARCH, F.lit(None).cast("string").alias("via"), "proved_at")


def two_hop_proofs(asked: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """The earliest proof of each search by a fact of ``first`` followed by one of ``second``.

    Each search starts from the shorter of its two lists, the targets of A or the sources of B,
    and looks the other fact up by both of its ends, so long lists of hub terms aren't expanded.
    """
    first, second = first.toDF("a", "h", "via", "t1"), second.toDF("via", "r", "b", "t2")
    ahead = first.groupBy("a", "h").agg(F.count("*").alias("ahead"))
    behind = second.groupBy("r", "b").agg(F.count("*").alias("behind"))
    sized = asked.join(ahead, ["a", "h"]).join(behind, ["r", "b"])
    forward = sized.filter("ahead <= behind").join(first, ["a", "h"]).join(second, ["via", "r", "b"])
    backward = sized.filter("ahead > behind").join(second, ["r", "b"]).join(first, ["a", "h", "via"])
    columns = [*SEARCH, "via", F.greatest("t1", "t2").alias("proved_at")]
    return _earliest(forward.select(*columns).unionByName(backward.select(*columns)))


def _take(log: BatchLog, questions: DataFrame, pages: DataFrame, batch: int) -> None:
    """Commit a batch: its searches, its facts and the proofs that they add to earlier batches."""
    if batch in log.committed():
        return
    asked, facts = session.pin(searches(questions)), session.pin(page_facts(pages))
    new, old = asked.select(*SEARCH).distinct(), log.read("searches")
    found = [direct_proofs(new, facts), two_hop_proofs(new, facts, facts)]
    if old is not None:
        old, before = old.select(*SEARCH).distinct(), log.read("facts")
        every = before.unionByName(facts)
        found = [
            direct_proofs(new, every), two_hop_proofs(new, every, every),
            direct_proofs(old, facts), two_hop_proofs(old, facts, every), two_hop_proofs(old, before, facts),
        ]
    proofs = found[0]
    for more in found[1:]:
        proofs = proofs.unionByName(more)
    log.write({"searches": asked, "facts": facts, "proofs": _earliest(proofs)}, batch)


def start_waiting_questions(
    spark: SparkSession, questions_dir: str, pages_dir: str, state_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Take every question and page file available now, then stop; resumable from ``checkpoint_dir``."""

    def stream(folder: str, ddl: str, name: str) -> DataFrame:
        return spark.readStream.schema(ddl).parquet(folder).select(F.struct("*").alias(name))

    questions, pages = stream(questions_dir, QUESTION_DDL, "question"), stream(pages_dir, PAGE_DDL, "page")
    log = BatchLog(spark, state_dir)

    def take(batch: DataFrame, epoch: int) -> None:
        _take(log, *(batch.filter(f"{c} is not null").select(f"{c}.*") for c in ("question", "page")), epoch)

    return (
        questions.unionByName(pages, allowMissingColumns=True)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_answers(spark: SparkSession, state_dir: str, patience: Column | None = None) -> DataFrame:
    """``qid, status, answered_at, via`` of every question taken so far.

    A question is answered ``yes`` when it was first proved within ``patience`` (30 days by default)
    of being asked, or before; otherwise ``no``, at the end of that time. ``via`` is the term
    between the two facts of a proof, null for a direct one.
    """
    log = BatchLog(spark, state_dir)
    given_up = F.col("asked_at") + (F.expr("interval 30 days") if patience is None else patience)
    asked = log.read("searches").dropDuplicates(["qid"])
    # Null terms never equal anything, so questions without a second term stay unproved.
    answered = asked.join(_earliest(log.read("proofs")), SEARCH, "left")
    proved = F.coalesce(F.col("proved_at") <= given_up, F.lit(False))
    return answered.select(
        "qid", F.when(proved, catalog.YES).otherwise(catalog.NO).alias("status"),
        F.when(proved, F.greatest("asked_at", "proved_at")).otherwise(given_up).alias("answered_at"),
        F.when(proved, F.col("via")).alias("via"),
    )
