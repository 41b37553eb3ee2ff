"""Searches read only the part of the graph that their questions can need."""

import pytest

from noema.operators import inference as inf
from noema.operators.sieve import sift
from noema.plans import graph

QUESTIONS = "qid long, term_a string, relation string, term_b string, mode int"


def test_sift_keeps_every_match_and_few_others(spark):
    rows = spark.range(50_000).selectExpr("id", "id % 7 as kind", "string(id) as name")
    keys = spark.createDataFrame([(i, i % 7) for i in range(0, 50_000, 500)], "id int, kind long")
    names = spark.createDataFrame([("17",), (None,), ("none",)], "name string")
    kept = {r.id for r in sift(rows, keys, names).collect()}
    assert {*range(0, 50_000, 500), 17} <= kept and len(kept) < 150
    assert sift(rows, keys.limit(0)).isEmpty()


def test_asked_links_hold_whole_lists_of_all_namesakes(spark):
    nodes = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), *[(n, f"x{n}") for n in range(10, 2000)]], "eid long, name string")
    links = [(n, n % 3 + 1 if n < 40 else n, n + 1, 6 if n % 2 else 8, n) for n in range(10, 1999)] + [(5000, 1500, 3, 9, -1), (5001, 1501, 3, 8, 1)]
    links = spark.createDataFrame(links, "rid long, node1 long, node2 long, type int, w int")
    questions = spark.createDataFrame([(1, "a", "r_has_part", "b", 1), (2, "x50", "r_nothing", "b", 1), (3, "x51", "r_isa", None, 2)], QUESTIONS)
    kept = {r.rid for r in inf.asked_links(links, nodes, questions).collect()}
    needed = {r.rid for r in links.filter("node1 in (1, 2) and type = 6 or node1 = 51 and type = 8 or node2 = 3 and type = 9").collect()}
    assert needed <= kept and 5000 in kept and len(kept) < len(needed) + 20
