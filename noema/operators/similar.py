"""Terms that share a large part of their facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noema import catalog, session
from noema.operators.facts import usable_arcs
from noema.operators.graph import rank_rows
from noema.operators.rules import join_in_blocks


def _needed(facts: Column, min_shared: int, share: float) -> Column:
    return F.greatest(F.lit(min_shared), F.ceil(facts * share - 1e-9)).cast("int")


def likely_pairs(facts: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """``eid_a, eid_b, size_a, size_b``: all similar pairs of nodes, and few others, with how many facts each has.

    ``facts`` are distinct ``eid, fact``. Comparing all nodes that share any fact would join every popular fact with
    itself. Here each node lists its facts from the rarest to the most popular. Two similar nodes must share one early
    enough in both lists that what follows it can still make up the facts they need.

    A fact also sets one of 128 bits of its node. Each bit that only one of two nodes has stands for a fact that the
    other lacks, which rules out nearly all dissimilar pairs as soon as they meet.
    """
    place, one, none = F.pmod(F.xxhash64("fact"), F.lit(128)).cast("int"), F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    bit = F.call_function("shiftleft", one, place % 64)
    sizes = facts.groupBy("eid").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.bit_or(F.when(place < 64, bit).otherwise(none)).alias("low"), F.bit_or(F.when(place >= 64, bit).otherwise(none)).alias("high"),
    ).filter(F.col("size") >= min_shared)
    holders = facts.groupBy("fact").agg(F.count(F.lit(1)).alias("holders"))
    placed = rank_rows(facts.join(holders, "fact").join(sizes, "eid"), ["eid"], [F.col("holders"), F.col("fact")], "place")
    # From this place on, too few facts would be left.
    early = placed.filter((F.col("holders") > 1) & (F.col("place") <= F.col("size") - _needed(F.col("size"), min_shared, min_similarity) + 1))
    a, b = (early.select("fact", *[F.col(c).alias(f"{c}_{side}") for c in ("eid", "size", "place", "low", "high")]) for side in "ab")
    enough = _needed(F.col("size_a") + F.col("size_b"), min_shared, min_similarity / (1 + min_similarity))
    still = 1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))

    def common(own: str, other: str) -> Column:
        lacking = [F.bit_count(F.col(f"{bits}_{own}").bitwiseAND(F.bitwise_not(f"{bits}_{other}"))) for bits in ("low", "high")]
        return F.col(f"size_{own}") - lacking[0] - lacking[1]

    return (
        join_in_blocks(a, b, "fact", "eid_a", "eid_b")
        .filter((F.col("eid_a") < F.col("eid_b")) & (F.least(still, common("a", "b"), common("b", "a")) >= enough))
        .select("eid_a", "eid_b", "size_a", "size_b").distinct()
    )


def similar_terms(edges: DataFrame, min_shared: int = 3, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of nodes with at least ``min_shared`` facts in common, and that share of the facts of both.

    ``eid_a, eid_b, shared, similarity, synonyms``, ``eid_a`` being the smaller id. A fact is a distinct type and
    target of an edge that the crowd judged true; ``similarity`` divides the shared facts by those that either has.

    Only the ``likely_pairs`` are compared fact by fact.
    """
    facts = session.pin(usable_arcs(edges).select(F.col("node1").alias("eid"), F.struct("type", "node2").alias("fact")))
    pairs = likely_pairs(facts, min_shared, min_similarity)
    both = F.col("size_a") + F.col("size_b")
    # The facts of the node with fewer are looked up among those of the other.
    fewer = F.col("size_a") <= F.col("size_b")
    asked = pairs.withColumn("eid", F.when(fewer, F.col("eid_a")).otherwise(F.col("eid_b"))).withColumn(
        "_other", F.when(fewer, F.col("eid_b")).otherwise(F.col("eid_a"))
    )
    shared = (
        asked.join(facts, "eid").join(facts.withColumnRenamed("eid", "_other"), ["_other", "fact"], "left_semi")
        .groupBy("eid_a", "eid_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("similarity", F.col("shared") / (both - F.col("shared")))
        .filter((F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity))
    )
    synonyms = edges.filter((F.col("type") == catalog.R_SYN) & (F.col("w") > 0)).select(
        F.least("node1", "node2").alias("eid_a"), F.greatest("node1", "node2").alias("eid_b"), F.lit(True).alias("_syn")
    ).distinct()
    return shared.join(synonyms, ["eid_a", "eid_b"], "left").select(
        "eid_a", "eid_b", "shared", "similarity", F.coalesce("_syn", F.lit(False)).alias("synonyms")
    )
