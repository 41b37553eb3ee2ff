"""Reachability over the graph: closures, deep answers, components and cycles.

All of these are iterative joins over the edge table: each round extends a frontier by
one hop, drops what was already reached and checkpoints the state, so that lineage stays
one round deep and a lost executor recomputes at most one round. The number of rounds is
bounded by the depth asked for or by the graph's diameter; only a row count per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noema import catalog, session
from noema.operators import inference as inf


_pin = session.pin


def positive(edges: DataFrame, rel: int) -> DataFrame:
    """Distinct ``(node1, node2)`` of the edges of one relation with a positive weight."""
    return edges.filter((F.col("type") == rel) & (F.col("w") > 0)).select("node1", "node2").distinct()


def bounded_closure(arcs: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Nodes reachable from each source in 1..max_hops arcs, with the fewest hops.

    ``arcs`` are distinct ``(node1, node2)``; ``sources`` one column ``src``. The source
    itself is never reported, even when a cycle leads back to it.
    """
    frontier = sources.select("src", F.col("src").alias("node")).distinct()
    arcs = _pin(arcs.repartition("node1"))
    reached = None
    for hop in range(1, max_hops + 1):
        step = (
            frontier.join(arcs.withColumnRenamed("node1", "node"), "node")
            .select("src", F.col("node2").alias("node"))
            .filter(F.col("node") != F.col("src"))
            .distinct()
        )
        if reached is not None:
            step = step.join(reached.select("src", "node"), ["src", "node"], "left_anti")
        step = _pin(step.withColumn("hops", F.lit(hop)))
        reached = step if reached is None else _pin(reached.unionByName(step))
        frontier = step.select("src", "node")
    return reached


def isa_closure(edges: DataFrame, sources: DataFrame, max_hops: int = 4) -> DataFrame:
    """Generics of each source through 1..max_hops positive r_isa edges: ``node1, generic, hops``."""
    closure = bounded_closure(positive(edges, catalog.R_ISA), sources, max_hops)
    return closure.select(F.col("src").alias("node1"), F.col("node").alias("generic"), F.col("hops").cast("int"))


def deduction_sources(nodes: DataFrame, questions: DataFrame) -> DataFrame:
    """Resolved term_a of the valid deduction questions: ``qid, src, _r, _b``."""
    prepared = inf.prepare_questions(nodes, questions)
    return prepared.filter(
        (F.col("_status0") == catalog.VALID) & (F.col("mode") == catalog.MODE_DEDUCTION) & F.col("_a").isNotNull()
    ).select("qid", F.col("_a").alias("src"), F.col("rel_id").alias("_r"), F.col("term_b").alias("_b"))


def deep_deduction_answers(nodes: DataFrame, cands: DataFrame, questions: DataFrame, max_hops: int = 4) -> DataFrame:
    """Deduction through generics up to ``max_hops`` r_isa hops: the nearest proving generic."""
    asked = deduction_sources(nodes, questions)
    closure = isa_closure(cands, asked.select("src").distinct(), max_hops)
    problems = asked.select("src", "_r", "_b").distinct()
    facts = cands.select(F.col("node1").alias("generic"), F.col("type").alias("_r"), F.col("name2").alias("_b"))
    proving = (
        problems.join(closure.withColumnRenamed("node1", "src"), "src")
        .join(facts, ["generic", "_r", "_b"], "left_semi")
        .groupBy("src", "_r", "_b")
        .agg(F.min(F.struct("hops", "generic")).alias("_p"))
    )
    return asked.join(proving, ["src", "_r", "_b"], "left").select(
        "qid",
        F.col("_p").isNotNull().alias("found"),
        F.col("_p.hops").cast("int").alias("hops"),
        F.col("_p.generic").alias("via_eid"),
    )


def deep_transitive_answers(nodes: DataFrame, cands: DataFrame, questions: DataFrame) -> DataFrame:
    """Whether B is reachable from A by a chain of R edges of any length, and the fewest hops.

    A breadth-first search runs from every distinct ``(A, R)`` at once; a search stops
    expanding once every question on it is answered, and the loop ends when no search
    has a frontier left.
    """
    prepared = inf.prepare_questions(nodes, questions)
    asked = prepared.filter(
        (F.col("_status0") == catalog.VALID) & (F.col("mode") == catalog.MODE_TRANSITIVE) & F.col("_a").isNotNull()
    ).select("qid", F.col("_a").alias("src"), F.col("rel_id").alias("_r"), F.col("term_b").alias("_b"))
    problems = asked.filter(F.col("_b").isNotNull()).select("src", "_r", "_b").distinct()
    # The arcs of the asked relations, pinned once and partitioned on the join key, so each
    # round shuffles only its frontier.
    arcs = _pin(
        cands.select(F.col("node1").alias("node"), F.col("type").alias("_r"), F.col("node2").alias("next"))
        .join(problems.select("_r").distinct(), "_r", "left_semi")
        .distinct()
        .repartition("node", "_r")
    )
    names = nodes.select(F.col("eid").alias("node"), F.col("name").alias("_b"))

    pending = _pin(problems)
    frontier = pending.select("src", "_r").distinct().withColumn("node", F.col("src"))
    steps: list[DataFrame] = []
    hits_by_hop: list[DataFrame] = []
    hop = 0
    while True:
        hop += 1
        step = frontier.join(arcs, ["node", "_r"]).select("src", "_r", F.col("next").alias("node")).distinct()
        if steps:
            visited = steps[0]
            for earlier in steps[1:]:
                visited = visited.union(earlier)
            step = step.join(visited, ["src", "_r", "node"], "left_anti")
        step = _pin(step)
        if step.isEmpty():
            break
        steps.append(step)
        hits = (
            step.join(names, "node")
            .join(pending, ["src", "_r", "_b"], "left_semi")
            .select("src", "_r", "_b")
            .distinct()
            .withColumn("hops", F.lit(hop))
        )
        hits_by_hop.append(hits)
        # Searches whose questions are all answered stop expanding.
        pending = _pin(pending.join(hits, ["src", "_r", "_b"], "left_anti"))
        frontier = step.join(pending.select("src", "_r").distinct(), ["src", "_r"], "left_semi")
        if frontier.isEmpty():
            break
    found = problems.withColumn("hops", F.lit(None).cast("int")).limit(0)
    for hits in hits_by_hop:
        found = found.unionByName(hits)
    return asked.join(found, ["src", "_r", "_b"], "left").select(
        "qid", F.col("hops").isNotNull().alias("reachable"), F.col("hops").cast("int")
    )


def _star(arcs: DataFrame, wide: bool) -> DataFrame:
    """One star step over arcs ``(hi, lo)`` with ``hi > lo``.

    Every node finds the smallest node among itself and its neighbours and hands it to them.
    The wide step looks at all neighbours and rewires the larger ones; the narrow step looks
    at the smaller ones only. Neither ever splits or merges components.
    """
    near = arcs.select(F.col("hi").alias("n"), F.col("lo").alias("v"))
    if wide:
        near = near.union(arcs.select("lo", "hi"))
    smallest = near.groupBy("n").agg(F.min("v").alias("m")).select("n", F.least("n", "m").alias("m"))
    if wide:
        moved = near.filter("v > n").join(smallest, "n").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    else:
        moved = (
            near.join(smallest, "n").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .union(smallest.select("n", "m"))
        )
    return moved.filter("hi > lo").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(node1, node2)`` pairs.

    Alternates wide and narrow star steps until the arcs stop changing; every component is
    then one star around its smallest node. Chains shorten by about half each time, so the
    number of rounds follows the logarithm of the longest one. Returns ``eid, cluster`` with
    ``cluster`` the smallest id of the component; nodes whose only link is to themselves
    are left out.
    """

    def state(arcs: DataFrame) -> tuple:
        return tuple(arcs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    arcs = _pin(
        pairs.filter("node1 <> node2")
        .select(F.greatest("node1", "node2").alias("hi"), F.least("node1", "node2").alias("lo"))
        .distinct()
    )
    before = state(arcs)
    while before[0]:
        arcs = _pin(_star(_star(arcs, wide=True), wide=False))
        after = state(arcs)
        if after == before:
            break
        before = after
    return arcs.select(F.col("hi").alias("eid"), F.col("lo").alias("cluster")).union(arcs.select("lo", "lo").distinct())


def synonym_clusters(edges: DataFrame) -> DataFrame:
    """Components of positive r_syn edges read both ways: ``eid, cluster, size``."""
    comp = connected_components(positive(edges, catalog.R_SYN))
    sizes = comp.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "cluster").filter(F.col("size") >= 2).select("eid", "cluster", F.col("size").cast("bigint"))


def _trim(arcs: DataFrame) -> DataFrame:
    """Drop arcs touching nodes with no incoming or no outgoing arc, until none is left to drop.

    Such nodes lie on no cycle; trimming leaves the (usually small) cyclic core.
    """
    while True:
        has_in = arcs.select(F.col("node2").alias("n")).distinct()
        has_out = arcs.select(F.col("node1").alias("n")).distinct()
        live = has_in.join(has_out, "n")
        kept = (
            arcs.join(live.withColumnRenamed("n", "node1"), "node1", "left_semi")
            .join(live.withColumnRenamed("n", "node2"), "node2", "left_semi")
        )
        kept = _pin(kept)
        if kept.count() == arcs.count():
            return kept
        arcs = kept


def _propagate_min(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Push the smallest label forward along arcs until no label changes."""
    while True:
        offered = (
            arcs.join(labels.select(F.col("eid").alias("node1"), F.col("color").alias("_offer")), "node1")
            .groupBy(F.col("node2").alias("eid"))
            .agg(F.min("_offer").alias("_offer"))
        )
        updated = _pin(
            labels.join(offered, "eid", "left").select(
                "eid", F.least("color", F.coalesce("_offer", "color")).alias("color"),
                F.coalesce(F.col("_offer") < F.col("color"), F.lit(False)).alias("_moved"),
            )
        )
        if updated.filter("_moved").isEmpty():
            return updated.select("eid", "color")
        labels = updated.select("eid", "color")


def strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """Strongly connected components of the cyclic core of a directed graph.

    Forward-backward colouring: every node takes the smallest id that reaches it; the
    node whose id is its colour is a root, and the nodes of that colour that reach the
    root form its component. Components found are removed and the rest coloured again.
    Returns ``eid, component`` (the smallest id of the component, which is its root).
    """
    core = _trim(arcs.filter(F.col("node1") != F.col("node2")))
    remaining = core
    found = None
    while not remaining.isEmpty():
        nodes = remaining.select(F.col("node1").alias("eid")).union(remaining.select(F.col("node2").alias("eid"))).distinct()
        colors = _propagate_min(remaining, nodes.withColumn("color", F.col("eid")))
        # Backward search from each root, inside its colour.
        same = (
            remaining.join(colors.select(F.col("eid").alias("node1"), F.col("color").alias("c1")), "node1")
            .join(colors.select(F.col("eid").alias("node2"), F.col("color").alias("c2")), "node2")
            .filter(F.col("c1") == F.col("c2"))
            .select("node1", "node2", F.col("c1").alias("color"))
        )
        members = _pin(colors.filter(F.col("eid") == F.col("color")))
        frontier = members
        while True:
            back = (
                same.join(frontier.select(F.col("eid").alias("node2"), "color"), ["node2", "color"])
                .select(F.col("node1").alias("eid"), "color")
                .distinct()
                .join(members, ["eid", "color"], "left_anti")
            )
            back = _pin(back)
            if back.isEmpty():
                break
            members = _pin(members.unionByName(back))
            frontier = back
        comp = members.select("eid", F.col("color").alias("component"))
        found = comp if found is None else _pin(found.unionByName(comp))
        done = members.select("eid")
        remaining = _pin(
            remaining.join(done.withColumnRenamed("eid", "node1"), "node1", "left_anti")
            .join(done.withColumnRenamed("eid", "node2"), "node2", "left_anti")
        )
        remaining = _trim(remaining) if not remaining.isEmpty() else remaining
    return found


def isa_cycles(edges: DataFrame) -> DataFrame:
    """Nodes lying on a directed cycle of positive r_isa edges: ``eid, cycle_group, group_size``.

    A component of two or more nodes is a cycle group; a node whose only cycle is a
    self-loop forms a group of its own.
    """
    arcs = positive(edges, catalog.R_ISA)
    sccs = strongly_connected_components(arcs)
    if sccs is None:
        sccs = arcs.select(F.col("node1").alias("eid"), F.col("node1").alias("component")).limit(0)
    sizes = sccs.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    multi = sccs.join(sizes, "component").filter(F.col("group_size") >= 2)
    loops = arcs.filter(F.col("node1") == F.col("node2")).select(F.col("node1").alias("eid")).distinct()
    single = (
        loops.join(multi.select("eid"), "eid", "left_anti")
        .select("eid", F.col("eid").alias("component"), F.lit(1).cast("bigint").alias("group_size"))
    )
    return (
        multi.select("eid", "component", "group_size")
        .unionByName(single)
        .select("eid", F.col("component").alias("cycle_group"), F.col("group_size").cast("bigint"))
    )
