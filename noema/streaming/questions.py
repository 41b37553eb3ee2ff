"""Answering questions that arrive as a stream.

Questions land as Parquet files in a folder. A Structured Streaming query reads them in
file order, drops redelivered qids with its state store (kept across restarts by the
checkpoint), answers each micro-batch against the static graph, and commits the batch's
answers to the sink under its batch id (``commits.BatchLog``). A replayed batch that was
committed before is not written again, so the sink holds every qid exactly once however
often the query is stopped and restarted.

No watermark is used: a question is answered however late it arrives, so the dedupe
state keeps every qid seen. On a cluster the RocksDB state store provider keeps that
state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noema import session
from noema.operators import graph as g
from noema.operators import inference as inf
from noema.sources import tables as t
from noema.streaming.commits import BatchLog

QUESTION_DDL = ", ".join(f"{c} {t.TYPES['questions'][c]}" for c in t.COLUMNS["questions"])


def question_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Questions read as a stream from the Parquet files in ``source_dir``, redeliveries dropped."""
    reader = spark.readStream.schema(QUESTION_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).dropDuplicates(["qid"])


def start_answer_stream(
    spark: SparkSession,
    source_dir: str,
    nodes: DataFrame,
    cands: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    index: g.SearchIndex | None = None,
) -> StreamingQuery:
    """Answer every question file available now, then stop; resumable from ``checkpoint_dir``.

    ``index`` is the graph's search index, built once for all micro-batches.
    """

    def answer_batch(batch: DataFrame, epoch: int) -> None:
        batch = session.pin(batch)  # read and deduplicated once, however often it is used below
        answers = inf.answer_questions(nodes, cands, batch, index=index)
        asked = batch.select("qid", "asked_at")
        BatchLog(spark, sink_dir).write({"answers": answers.join(asked, "qid")}, epoch)

    return (
        question_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_answers(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The answers committed so far, one row per qid."""
    return BatchLog(spark, sink_dir).read("answers")


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    nodes: DataFrame,
    cands: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    index: g.SearchIndex | None = None,
) -> StreamingQuery:
    """Count answered questions per hour of asking and status, each qid once.

    Each micro-batch writes the counts of its own new qids; a late question adds to its
    hour in whichever batch it arrives, and ``read_hourly_counts`` sums the batches.
    """

    def count_batch(batch: DataFrame, epoch: int) -> None:
        batch = session.pin(batch)
        answers = inf.answer_questions(nodes, cands, batch, index=index).join(batch.select("qid", "asked_at"), "qid")
        counts = answers.groupBy(F.window("asked_at", "1 hour").start.alias("window_start"), "status").agg(
            F.count(F.lit(1)).alias("questions")
        )
        BatchLog(spark, sink_dir).write({"counts": counts}, epoch)

    return (
        question_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Questions per (hour, status) over every batch written so far."""
    return (
        BatchLog(spark, sink_dir)
        .read("counts")
        .groupBy("window_start", "status")
        .agg(F.sum("questions").cast("bigint").alias("questions"))
    )
