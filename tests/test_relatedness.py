"""Similar and important terms, strongest chains and the skeleton of the taxonomy, each against a plain statement."""

import heapq
import re

import numpy as np
import pytest
from noema.operators import similar

COPIES = ["sf0.001", "odd"]
KNOWN = {5, 6, 7, 8, 9, 10, 17, 24, 25, 26, 28}


def test_similar_terms_at_the_limits(spark):
    """Few, many and equal facts, and shares of exactly three tenths."""
    facts = {1: range(3), 2: range(3), 3: range(2), 4: range(10), 5: range(7, 10), 6: [*range(100, 110), 0, 1, 2], 7: range(100, 130), 8: range(107, 200)}
    edges = [(i * 1000 + n, i, 500 + n, 6, 1) for i, fs in facts.items() for n in fs] + [(1, 2, 1, 5, 3), (2, 4, 1, 5, -3)]
    got = similar.similar_terms(spark.createDataFrame(edges, "rid long, node1 long, node2 long, type int, w int")).collect()
    sets = {i: {(6, n) for n in fs} | ({(5, "x")} if i == 2 else set()) for i, fs in facts.items()}
    expected = {
        (a, b, len(sets[a] & sets[b])) for a in sets for b in sets
        if a < b and len(sets[a] & sets[b]) >= 3 and 10 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert {tuple(r)[:3] for r in got} == expected and {(4, 5, 3), (1, 4, 3)} <= expected
    assert {(r.eid_a, r.eid_b) for r in got if r.synonyms} == {(1, 2)}


def test_nodes_that_only_share_a_popular_fact_are_not_compared(spark):
    """Each of 60 nodes has 5 of 40 popular facts, so most pairs share one fact at most."""
    sets = {n: {(n * k + k * k) % 40 for k in (1, 3, 7, 11, 19)} for n in range(60)}
    facts = spark.createDataFrame([(n, f) for n, fs in sets.items() for f in fs], "eid long, fact long")
    pairs = {(r.eid_a, r.eid_b) for r in similar.likely_pairs(facts, 3, 0.3).collect()}
    shared = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b}
    alike = {p for p, n in shared.items() if n >= 3 and 10 * n >= 3 * len(sets[p[0]] | sets[p[1]])}
    assert alike <= pairs
    assert len(pairs - alike) * 5 < sum(n in (1, 2) for n in shared.values())
