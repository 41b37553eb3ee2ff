"""Near-duplicate groups by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noema import session
from noema.llm.arrow import with_results
from noema.operators.reach import connected_components

SEED = 42
# Shingles whose bits are summed at once.
SLICE = 100_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash, as a signed integer, over shingles of ``shingle`` lower-cased words.

    Every occurrence of a shingle votes. A bit is set if more than half the votes have it; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        votes += np.unpackbits(hashes[at : at + SLICE].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` for every row."""

    def work() -> Callable[[list[bytes]], list]:
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return with_results(docs, ["doc_id"], "fingerprint long", work).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "fingerprint"
    )


def _flips(max_bits: int) -> np.ndarray:
    """All patterns of one to ``max_bits`` set bits."""
    return np.array(
        [sum(1 << b for b in bits) for n in range(1, max_bits + 1) for bits in combinations(range(64), n)], np.uint64
    )


def _stars(members: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """For each of the sorted ``members`` the smallest one it reaches by links of one flip."""
    other = members[:, None] ^ flips[None, :]
    at = np.minimum(np.searchsorted(members, other), len(members) - 1)
    near = np.where(members[at] == other, at, np.arange(len(members))[:, None])
    label = np.arange(len(members))
    while True:
        lower = np.minimum(label, label[near].min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return members[label]
        label = lower


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join up all distinct fingerprints at most ``max_bits`` bits apart.

    Two such fingerprints share at least ``8 - max_bits`` of their eight bytes at equal
    positions. The inverted index is therefore keyed by that many positional bytes at once: a
    posting list holds just the fingerprints whose tally of shared bytes reaches the guaranteed
    minimum, and the bits of the remaining bytes are then compared. A list can't outgrow the
    values of those remaining bytes, however many documents there are. Each member is linked to
    the smallest one it reaches within its list, so links grow with members and not with pairs.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2: longer lists would no longer fit one task")
    all_flips = _flips(max_bits)
    free = [sum(0xFF << (8 * p) for p in places) for places in combinations(range(8), max_bits)]
    flips = [all_flips[(all_flips & np.uint64(~m & (1 << 64) - 1)) == 0] for m in free]
    signed = [int(np.uint64(~m & (1 << 64) - 1).astype(np.int64)) for m in free]

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def join_up(which: pd.Series, lists: pd.Series) -> pd.Series:
        out = []
        for k, members in zip(which, lists):
            members = np.sort(np.asarray(members, np.int64).view(np.uint64))
            # 4,000 members at a time keep the table of neighbours small.
            first = _stars(members, flips[k]) if len(members) <= 4000 else _stars_of_many(members, flips[k])
            moved = first != members
            out.append([{"a": a, "b": b} for a, b in zip(members[moved].view(np.int64).tolist(), first[moved].view(np.int64).tolist())])
        return pd.Series(out)

    keyed = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("which", "shared"),
    )
    lists = keyed.groupBy("which", "shared").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
    return lists.select(F.explode(join_up("which", "members")).alias("l")).select("l.a", "l.b").distinct()


def _stars_of_many(members: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """As ``_stars``, one flip after the other, for lists of up to 65,536 members."""
    label = np.arange(len(members))
    near = []
    for flip in flips:
        other = members ^ flip
        at = np.minimum(np.searchsorted(members, other), len(members) - 1).astype(np.int32)
        near.append(np.where(members[at] == other, at, np.arange(len(members), dtype=np.int32)))
    while True:
        lower = label
        for at in near:
            lower = np.minimum(lower, lower[at])
        lower = lower[lower]
        if (lower == label).all():
            return members[label]
        label = lower


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; a component is
    all that is reachable over links, named by its smallest doc_id. Null, empty and blank texts
    have fingerprint 0 and are linked like any others. Rows with equal texts, or repeated rows,
    share their component. Rows without a doc_id keep their fingerprint's links; a component of
    only such rows has a null id. Other columns are left out.
    """
    prints = session.pin(fingerprints(docs, shingle))
    # One row per distinct fingerprint from here on, however many copies there are.
    smallest = session.pin(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(smallest, max_bits).toDF("node1", "node2"))
    named = smallest.join(groups.withColumnRenamed("eid", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("cluster", "fingerprint").alias("cluster")
    )
    ids = named.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    labels = named.join(ids, "cluster").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, with all its columns.

    Repeated rows of a kept doc_id count as one document. Rows without a doc_id can't be named
    by a group and all stay.
    """
    found = near_duplicates(docs.filter("doc_id is not null"), shingle, max_bits)
    kept = found.filter("doc_id = component_id").select("doc_id").distinct()
    return (
        docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .select(docs.columns).union(docs.filter("doc_id is null"))
    )
