"""Exact search for the highest inner products, score at a time over an impact-ordered index."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noema.llm.vectors import matrix

# Components that one block of the index holds, and queries that meet a block in one task.
BLOCK_COMPONENTS = 1 << 20
QUERY_ROWS = 4_096
# Queries whose scores for all members of a block are held at the same time.
BATCH = 128
# Scoring ends once no more than this share of a block can be among the best.
POSSIBLE = 1 / 50

INDEX = "block int, impact int, members array<bigint>, dims array<int>, values array<bigint>"


def _one_per_id(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their ids; of rows with the same id, the smallest vector."""
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*x.T[::-1], ids))
    ids, x = ids[order], x[order]
    first = np.r_[True, ids[1:] != ids[:-1]] if len(ids) else np.empty(0, bool)
    return ids[first], x[first]


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """Posting segments of ``vectors`` (``id, x``), in the columns of ``INDEX``.

    The impact of a component is its number of binary digits, so a segment holds the components of
    one block from half a power of two up to it. Its postings lie in three arrays: the vector's id, the
    dimension and the value. The segment of impact 0 names all members of the block; zeros have no posting.
    """
    def segments(key: tuple, rows: pa.Table) -> pa.Table:
        width = int(np.diff(rows["x"].combine_chunks().offsets.to_numpy()).max())
        ids, x = _one_per_id(rows["id"].to_numpy(), matrix(rows["x"], width))
        impact = np.frexp(np.abs(x).astype(float))[1]
        out = [(0, ids, ids[:0], ids[:0])]
        for level in np.unique(impact[x != 0]):
            member, dim = np.nonzero((impact == level) & (x != 0))
            out.append((int(level), ids[member], dim, x[member, dim]))
        levels, members, dims, values = zip(*out)
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(out), pa.int32()), "impact": pa.array(levels, pa.int32()),
            "members": pa.array(members, pa.list_(pa.int64())), "dims": pa.array(dims, pa.list_(pa.int32())),
            "values": pa.array(values, pa.list_(pa.int64())),
        })

    return vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(segments, INDEX)


def best_in_block(
    queries: tuple[np.ndarray, np.ndarray], ids: np.ndarray, segments: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], k: int
) -> list[tuple[int, int, int]]:
    """``query_id, id, score`` of each query's ``k`` best members of a block, ties to the smaller id.

    Segments are scored in the order of falling impact. What a member can still gain is at most the
    length of the query times the length of the member's components that weren't scored yet. Scoring
    ends when that proves nearly all members to be out; the rest are rescored exactly.
    """
    query_ids, q = queries
    exact = np.zeros((len(ids), q.shape[1]))
    slabs, later = [], []
    for _, member, dim, value in sorted(segments, key=lambda s: -s[0]):
        slab = np.zeros_like(exact)
        slab[np.searchsorted(ids, member), dim] = value
        exact += slab
        slabs.append(slab)
    unscored = (exact**2).sum(axis=1)
    for slab in slabs:
        unscored = np.maximum(unscored - (slab**2).sum(axis=1), 0)
        later.append(np.sqrt(unscored))
    out = []
    for at in range(0, len(q), BATCH):
        part, part_ids = q[at : at + BATCH].astype(float), query_ids[at : at + BATCH]
        length = np.sqrt((part**2).sum(axis=1))
        own = np.searchsorted(ids, part_ids)
        own_row = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == part_ids))
        scores = np.zeros((len(part), len(ids)))
        scores[own_row, own[own_row]] = -np.inf  # a query is no candidate of its own
        open_rows = np.arange(len(part))
        for n in range(-1, len(slabs)):
            if n >= 0:
                scores[open_rows] += part[open_rows] @ slabs[n].T
            last = n == len(slabs) - 1
            if not last and (n < 0 or length.max() * np.median(later[n]) > scores[open_rows[:1]].max()):
                continue  # the bound can't rule out much yet
            still = []
            for row in open_rows:
                s = scores[row]
                top = np.argpartition(s, -k)[-k:] if len(s) > k else np.arange(len(s))
                top = top[s[top] > -np.inf]
                floor = (exact[top] @ part[row]).min() if len(top) == k else -np.inf
                # One unit covers the rounding of lengths; scores are whole numbers.
                possible = np.flatnonzero((s + length[row] * later[n] + 1 > floor) & (s > -np.inf)) if slabs else top
                if not last and len(possible) > POSSIBLE * len(ids):
                    still.append(row)
                    continue
                score = exact[possible] @ part[row]
                best = np.lexsort((ids[possible], -score))[:k]
                out += [(int(part_ids[row]), int(ids[possible[b]]), int(score[b])) for b in best]
            open_rows = np.array(still, int)
            if not len(open_rows):
                break
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors with the highest inner product with each query.

    Both inputs hold ``id, x`` with vectors of whole numbers (``vectors.whole_vectors``). A query's own
    id is never found for it. Ranks start at 1, ties go to the smaller id, and a query with fewer
    than ``k`` candidates gets all of them. Shorter vectors count as filled up with zeros. Rows that share an
    id count as one, with the smallest vector. Scores are exact up to 2**53.

    The vectors are cut into blocks by a hash of their ids, and so are the queries. Each pair of
    blocks is searched by itself and passes on ``k`` rows a query, so that tasks stay small at any size.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    asked, query_width = queries.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    width = max(width or 0, query_width or 0, 1)
    blocks, parts = max(1, math.ceil(n * width / BLOCK_COMPONENTS)), max(1, math.ceil(asked / QUERY_ROWS))
    index = build_index(vectors, blocks).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread = queries.select("id", "x", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    def search(segments: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if segments.num_rows and asked.num_rows:
            rows = [tuple(np.asarray(segments[c][i].values) for c in ("members", "dims", "values")) for i in range(segments.num_rows)]
            impacts = segments["impact"].to_pylist()
            members = rows[impacts.index(0)][0]
            query = _one_per_id(asked["id"].to_numpy(), matrix(asked["x"], width))
            found = best_in_block(query, members, [(i, *r) for i, r in zip(impacts, rows) if i], k)
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    found = index.groupBy("block", "part").cogroup(spread.groupBy("block", "part")).applyInArrow(
        search, "query_id bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
