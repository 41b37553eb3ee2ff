"""Removal of long passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noema.llm.arrow import texts_of
from noema.llm.words import WordHashes, covered, run_hashes

# Words whose windows one task hashes and compares at a time.
CHUNK_WORDS = 1_000_000


def _repeated(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id."""
    order = np.lexsort((ids, hashes))
    h, i = hashes[order], ids[order]
    head = np.ones(len(h), bool)
    head[1:] = h[1:] != h[:-1]
    out = np.empty(len(h), bool)
    out[order] = i > i[head][np.cumsum(head) - 1]
    return out


def _anchors(hashes: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For every window in order, the smallest hash of the runs of half its length inside it.

    Equal windows have equal anchors, and windows close to each other mostly share one.
    """
    half = max(1, window // 2)
    runs, _, _ = run_hashes(hashes, lengths, half)
    low, width, inside = runs, 1, window - half + 1
    while width < inside:
        step = min(width, inside - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    count = lengths - window + 1
    skipped = np.cumsum(lengths - half + 1) - (lengths - half + 1) - (np.cumsum(count) - count)
    return low[np.arange(count.sum()) + np.repeat(skipped, count)]


def _chunks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Ids, numbers of words, word hashes and shared anchors, where given, of texts long enough for a window."""
    cache, chunk, held = WordHashes(), [], 0
    for batch in batches:
        shared = batch.column("shared") if "shared" in batch.schema.names else repeat(None)
        for doc_id, text, anchors in zip(batch.column("doc_id").to_pylist(), texts_of(batch), shared):
            words = text.split()
            if len(words) >= window:
                chunk.append((doc_id, len(words), cache.of(words), None if anchors is None else anchors.values.to_numpy()))
                held += len(words)
            if held >= CHUNK_WORDS:
                ids, lengths, hashes, known = zip(*chunk)
                yield np.array(ids, np.int64), np.array(lengths, np.int64), np.concatenate(hashes), list(known)
                chunk, held = [], 0
    if chunk:
        ids, lengths, hashes, known = zip(*chunk)
        yield np.array(ids, np.int64), np.array(lengths, np.int64), np.concatenate(hashes), list(known)


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``owner, shared``: the anchors in each document that another one has as well."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, hashes, _ in _chunks(batches, window):
            pairs = np.empty(int((lengths - window + 1).sum()), [("anchor", np.uint64), ("id", np.int64)])
            pairs["anchor"], pairs["id"] = _anchors(hashes, lengths, window), np.repeat(ids, lengths - window + 1)
            fresh = np.ones(len(pairs), bool)
            fresh[1:] = pairs[1:] != pairs[:-1]
            pairs = np.unique(pairs[fresh])
            # Of documents that share an anchor here, only the first has to look for others elsewhere.
            first = np.ones(len(pairs), bool)
            first[1:] = pairs["anchor"][1:] != pairs["anchor"][:-1]
            known = ~first
            known[:-1] |= ~first[1:]
            for rows, settled in ((pairs[known], True), (pairs[first], False)):
                columns = np.full(len(rows), settled), rows["anchor"].view(np.int64), rows["id"]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["known", "anchor", "doc_id"])

    found = docs.mapInArrow(find, "known boolean, anchor long, doc_id long")
    # Settled rows need no company: they spread over all partitions.
    group = Window.partitionBy("known", F.when(F.col("known"), F.xxhash64("anchor", "doc_id")).otherwise(F.col("anchor")))
    return (
        found.select("*", F.min("doc_id").over(group).alias("low"), F.max("doc_id").over(group).alias("high"))
        .filter("known or low < high").groupBy(F.col("doc_id").alias("owner")).agg(F.collect_set("anchor").alias("shared"))
    )


def _repeats(docs: DataFrame, window: int) -> DataFrame:
    """``owner, starts``: where the windows begin that a document with a smaller id has as well."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, words, shared in _chunks(batches, window):
            hashes, text, start = run_hashes(words, lengths, window)
            anchors = np.split(_anchors(words, lengths, window).view(np.int64), np.cumsum(lengths - window + 1)[:-1])
            live = np.concatenate([np.isin(a, s) for a, s in zip(anchors, shared)])
            start = (start - (np.cumsum(lengths) - lengths)[text]).astype(np.int32)[live]
            hashes, owner = hashes[live], ids[text[live]]
            columns = _repeated(hashes, owner), hashes.view(np.int64), owner, start
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["known", "hash", "doc_id", "start"])

    found = docs.mapInArrow(find, "known boolean, hash long, doc_id long, start int")
    group = F.when(F.col("known"), F.xxhash64("doc_id", "start")).otherwise(F.col("hash"))
    return (
        found.withColumn("hash", group).withColumn("low", F.min("doc_id").over(Window.partitionBy("known", "hash")))
        .filter("known or doc_id > low").groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("start").alias("starts"))
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the words in windows of ``window`` words that an earlier document also has.

    Returns ``doc_id, text, n_words, n_removed``: the words left, joined by single spaces, the
    words of the input and those removed. Words are runs of anything but ASCII white space;
    earlier documents are those with a smaller doc_id, as they were before any removal. A null
    text has no words and stays null. Rows without a doc_id are neither changed nor compared.
    Equal windows under the same doc_id don't count as repeats of each other, so repeated rows
    share one result. Other columns are left out.

    Each hash of a window finds its smallest doc_id. Most windows are spared the way there: every
    window has an anchor, the smallest hash of the shorter runs inside it, and a window whose anchor
    no other document has can't repeat. A task settles what its own texts share first and passes
    each hash on under its smallest id only, so a passage held by many documents meets once per task.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows without an id take part in the joins under a key of their own, which spreads them out.
    key = F.coalesce("doc_id", F.xxhash64("text"))

    def with_lists(lists: DataFrame) -> DataFrame:
        return docs.join(lists, (key == F.col("owner")) & F.col("doc_id").isNotNull(), "left").drop("owner")

    anchored = with_lists(_shared_anchors(docs.filter("doc_id is not null and text is not null"), window))
    text = F.when(F.col("shared").isNotNull(), F.col("text")).alias("text")
    repeats = _repeats(anchored.select("doc_id", text, "shared"), window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            starts = batch.column("starts")
            for k, text in enumerate(texts_of(batch)):
                words = text.split()
                sizes.append(len(words))
                if starts[k].is_valid:
                    gone = covered(starts[k].values.to_numpy(), window, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words) if batch.column("text")[k].is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return with_lists(repeats).mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
