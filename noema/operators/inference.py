"""Answering whole tables of questions "does A stand in relation R to B?".

For a question ``(A, R, B, mode)`` the mode picks the first-hop relation H: r_isa for
deduction (1), r_hypo for induction (2), R itself for transitivity (3). The candidates X
are the targets of A's H edges, ranked heaviest first (NULL weights last, then target,
then rid). A candidate proves the question directly when it is named B, or in two hops
when an R edge leads from it to a node named B. The best-ranked proving candidate wins;
without one the answer is ``no`` ("no explanation found", not "false").

How the search scales
---------------------
Questions are first reduced to distinct *problems* ``(A, H, R, B)``. For each problem the
proving candidates are the intersection of A's H targets with the sources of R edges into
nodes named B (plus B itself). Both are picked out of the graph first, once for all problems
(``search_edges``). The join always walks the smaller of the two sides: the out-degree of
``(A, H)`` or the in-degree of ``(R, B)``. A hub term with a huge candidate list is
therefore met from the side of B, and a popular B from the side of A; the other side is
reached through an equi-join whose key holds both endpoints, so it never multiplies rows.
Ranks come from ``rank_edges``, which splits very long candidate lists over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noema import catalog, session
from noema.functions import text
from noema.operators import graph as g
from noema.operators.sieve import sift

ANSWER_COLUMNS = [
    "qid", "term_a", "relation", "term_b", "mode", "status", "proof", "via", "via_label",
    "via_rank", "via_weight", "truncated", "explanation",
]

PROBLEM = ["_a", "_h", "_r", "_b"]


def validate_questions(questions: DataFrame) -> DataFrame:
    """One row per distinct qid with ``rel_id`` and ``status``.

    ``status`` is ``invalid_relation`` when the relation is not exactly one of the
    catalogue names, else ``invalid_mode`` when the mode is not 1, 2 or 3, else ``valid``.
    """
    # Redelivered questions are whole-row copies, so a hash-based distinct collapses them.
    q = questions.select("qid", "term_a", "relation", "term_b", "mode").distinct()
    rel_id = catalog.relation_id(F.col("relation"))
    mode_ok = F.col("mode").isNotNull() & F.col("mode").isin(1, 2, 3)
    return q.withColumn("rel_id", rel_id).withColumn(
        "status",
        F.when(F.col("rel_id").isNull(), F.lit(catalog.INVALID_RELATION))
        .when(~mode_ok, F.lit(catalog.INVALID_MODE))
        .otherwise(F.lit(catalog.VALID)),
    )


def _search_terms(invert_has_part: bool) -> tuple[Column, Column, Column]:
    """(search-from term, search-to term, inverted flag) of each question."""
    if not invert_has_part:
        return F.col("term_a"), F.col("term_b"), F.lit(False)
    inverted = (F.col("mode") == catalog.MODE_TRANSITIVE) & (F.col("relation") == F.lit("r_has_part"))
    inverted = F.coalesce(inverted, F.lit(False))
    return (
        F.when(inverted, F.col("term_b")).otherwise(F.col("term_a")),
        F.when(inverted, F.col("term_a")).otherwise(F.col("term_b")),
        inverted,
    )


def prepare_questions(
    nodes: DataFrame, questions: DataFrame, invert_has_part: bool = False, names: DataFrame | None = None
) -> DataFrame:
    """Validated questions with the search start resolved to a node.

    Adds ``_src``/``_dst`` (search-from and search-to terms), ``_inverted``, ``rel_id``,
    ``_h`` (first-hop relation), ``_a`` (node id of ``_src``, the smallest eid with that
    exact name) and ``_status0`` (rejection status or ``valid``).
    """
    src, dst, inverted = _search_terms(invert_has_part)
    v = validate_questions(questions).withColumnRenamed("status", "_status0")
    v = v.withColumn("_src", src).withColumn("_dst", dst).withColumn("_inverted", inverted)
    v = v.withColumn("_h", catalog.first_hop_relation(F.col("mode"), F.col("rel_id")))
    ix = (names if names is not None else g.name_index(nodes)).select(F.col("name").alias("_src"), F.col("eid").alias("_a"))
    # Only valid questions need a lookup; rejected ones keep a NULL node.
    looked = v.join(ix, "_src", "left")
    return looked.withColumn("_a", F.when(F.col("_status0") == catalog.VALID, F.col("_a")))


def unknown_terms(nodes: DataFrame, questions: DataFrame) -> DataFrame:
    """``qid, term_a, status`` of the valid questions whose term no node is named after."""
    unknown = prepare_questions(nodes, questions).filter((F.col("_status0") == catalog.VALID) & F.col("_a").isNull())
    return unknown.select("qid", "term_a", F.lit(catalog.UNKNOWN_TERM).alias("status"))


def problems_of(prepared: DataFrame) -> DataFrame:
    """Distinct searches ``(A, H, R, B)`` of the questions that reach the graph."""
    return (
        prepared.filter(
            (F.col("_status0") == catalog.VALID) & F.col("_a").isNotNull() & F.col("_dst").isNotNull()
        )
        .select(
            F.col("_a"), F.col("_h"), F.col("rel_id").alias("_r"), F.col("_dst").alias("_b")
        )
        .distinct()
    )


def asked_links(links: DataFrame, nodes: DataFrame, questions: DataFrame, invert_has_part: bool = False) -> DataFrame:
    """The links that answering ``questions`` can need, and few others.

    They are the whole first-hop lists of all nodes named A, and the R links into nodes named B. Lists that no question
    searches may be incomplete, so only the ranks of searched ones hold in a candidate table made of these links.
    """
    return sift(links, *asked_ends(nodes, questions, invert_has_part))


def asked_ends(nodes: DataFrame, questions: DataFrame, invert_has_part: bool = False) -> tuple[DataFrame, DataFrame]:
    """What tells the links of ``asked_links``: ``node1, type`` of first-hop lists, and ``node2, type`` of links into B."""
    src, dst, _ = _search_terms(invert_has_part)
    valid = validate_questions(questions).filter(F.col("status") == catalog.VALID)
    first = valid.select(src.alias("name"), catalog.first_hop_relation(F.col("mode"), F.col("rel_id")).alias("type")).distinct()
    last = valid.select(dst.alias("name"), F.col("rel_id").alias("type")).distinct()
    return (
        first.join(nodes, "name").select(F.col("eid").alias("node1"), "type"),
        last.join(nodes, "name").select(F.col("eid").alias("node2"), "type"),
    )


def _candidate_rows(first_hop: DataFrame) -> DataFrame:
    """Tag first-hop rows ``(problem, rid, node2, w, name2)`` with their kind of proof."""
    return first_hop.withColumn(
        "proof", F.when(F.col("name2") == F.col("_b"), F.lit("direct")).otherwise(F.lit("two_hop"))
    )


def search_edges(cands: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges that ``problems`` can need, written once: the H lists of their A, and the R edges into their B.

    ``_a, _h, rid, node2, w, name2, rank`` and ``_r, _b, node2``, with ``node2`` the node in between.
    """
    known = cands.filter(F.col("type").isin(catalog.catalogue_ids()))
    first = known.select(F.col("node1").alias("_a"), F.col("type").alias("_h"), "rid", "node2", "w", "name2", "rank")
    second = known.select(F.col("type").alias("_r"), F.col("name2").alias("_b"), F.col("node1").alias("node2"))
    lists, ends = problems.select("_a", "_h").distinct(), problems.select("_r", "_b").distinct()
    return (
        session.keep(sift(first, lists).join(lists, ["_a", "_h"], "left_semi")),
        session.keep(sift(second, ends).join(ends, ["_r", "_b"], "left_semi")),
    )


def proving_candidates(
    nodes: DataFrame, edges: tuple[DataFrame, DataFrame], problems: DataFrame, index: g.SearchIndex | None = None
) -> DataFrame:
    """Every first-hop edge that proves its problem.

    ``edges`` are the ``search_edges`` of the problems. Columns: the problem
    ``_a, _h, _r, _b``, then ``rid, node2, w, name2, rank, proof``. Each problem is
    searched from the side with fewer rows (see the module notes).
    """
    first, into_b = edges
    names = index.names if index is not None else g.name_index(nodes)
    out_deg = first.groupBy("_a", "_h").agg(F.count(F.lit(1)).alias("_out"))
    in_deg = into_b.groupBy("_r", "_b").agg(F.count(F.lit(1)).alias("_in"))
    homonyms = names.select(F.col("name").alias("_b"), F.col("homonyms").alias("_hom"))
    sized = (
        problems.join(out_deg, ["_a", "_h"], "left")
        .join(in_deg, ["_r", "_b"], "left")
        .join(homonyms, "_b", "left")
        .select(
            *PROBLEM,
            (F.coalesce("_out", F.lit(0)) <= F.coalesce("_in", F.lit(0)) + F.coalesce("_hom", F.lit(0))).alias("_fwd"),
        )
    )
    forward = sized.filter("_fwd").select(*PROBLEM)
    backward = sized.filter(~F.col("_fwd")).select(*PROBLEM)

    # From A: every H target, then keep those named B or holding an R edge into B.
    fwd_rows = _candidate_rows(forward.join(first, ["_a", "_h"]))
    fwd_proofs = fwd_rows.filter(F.col("proof") == "direct").unionByName(
        fwd_rows.filter(F.col("proof") == "two_hop").join(into_b, ["node2", "_r", "_b"], "left_semi")
    )

    # From B: nodes named B and sources of R edges into them, then A's H edges to those.
    via_edge = backward.join(into_b, ["_r", "_b"]).select(*PROBLEM, "node2")
    via_name = backward.join(nodes.select(F.col("name").alias("_b"), F.col("eid").alias("node2")), "_b").select(*PROBLEM, "node2")
    targets = via_edge.unionByName(via_name).distinct()
    bwd_proofs = _candidate_rows(targets.join(first, ["_a", "_h", "node2"]))

    return fwd_proofs.unionByName(bwd_proofs).select(*PROBLEM, "rid", "node2", "w", "name2", "rank", "proof")


def capped_candidates(ranked_named: DataFrame, problems: DataFrame, k: int) -> DataFrame:
    """Proving candidates among each problem's ``k`` best-ranked candidates."""
    first = ranked_named.filter(F.col("rank") <= k).select(
        F.col("node1").alias("_a"), F.col("type").alias("_h"), "rid", "node2", "w", "name2", "rank"
    )
    rows = _candidate_rows(problems.join(first, ["_a", "_h"]))
    into_b = ranked_named.select(F.col("node1").alias("node2"), F.col("type").alias("_r"), F.col("name2").alias("_b"))
    return rows.filter(F.col("proof") == "direct").unionByName(
        rows.filter(F.col("proof") == "two_hop").join(into_b, ["node2", "_r", "_b"], "left_semi")
    ).select(*PROBLEM, "rid", "node2", "w", "name2", "rank", "proof")


def best_proofs(proofs: DataFrame) -> DataFrame:
    """The best-ranked proof of each problem (partial then final aggregation)."""
    best = proofs.groupBy(*PROBLEM).agg(
        F.min(F.struct("rank", "rid", "node2", "w", "name2", "proof")).alias("_best")
    )
    return best.select(
        *PROBLEM,
        F.col("_best.rank").alias("via_rank"),
        F.col("_best.rid").alias("via_rid"),
        F.col("_best.node2").alias("via_eid"),
        F.col("_best.w").alias("via_weight"),
        F.col("_best.name2").alias("via"),
        F.col("_best.proof").alias("proof"),
    )


def answer_questions(
    nodes: DataFrame,
    cands: DataFrame,
    questions: DataFrame,
    max_candidates: int | None = None,
    min_weight: int | None = None,
    invert_has_part: bool = False,
    index: g.SearchIndex | None = None,
) -> DataFrame:
    """One answer row per distinct qid (columns ``ANSWER_COLUMNS``).

    ``nodes`` are ``(eid, name)`` and ``cands`` the candidate table of the graph
    (``graph.candidate_table``). ``max_candidates`` tries only each question's k
    best-ranked candidates and sets ``truncated`` on ``no`` answers that left candidates
    untried; ``min_weight`` drops edges with NULL weight or a weight below it from both
    hops; ``invert_has_part`` searches transitive r_has_part
    questions from B towards A. ``index`` is the graph's ``SearchIndex`` when it has been
    built already (it is rebuilt when ``min_weight`` changes the edges).
    """
    if min_weight is not None:
        # Lists are in the order of falling weight, so what stays is the start of each and keeps its ranks.
        cands = cands.filter(F.col("w") >= F.lit(min_weight))
        index = None
    names = index.names if index is not None else None
    # The prepared questions feed both the search and the final join back: pin them once.
    prepared = session.pin(prepare_questions(nodes, questions, invert_has_part, names))
    problems = problems_of(prepared)

    if max_candidates is None:
        proofs = proving_candidates(nodes, search_edges(cands, problems), problems, index)
        overflow = None
    else:
        proofs = capped_candidates(cands, problems, max_candidates)
        overflow = (
            cands.filter(F.col("rank") == max_candidates + 1)
            .select(F.col("node1").alias("_a"), F.col("type").alias("_h"))
            .withColumn("_more", F.lit(True))
        )

    best = g.label_senses(nodes, best_proofs(proofs), name_col="via", label_col="via_label")
    keyed = prepared.withColumn("_r", F.col("rel_id")).withColumn("_b", F.col("_dst"))
    joined = keyed.join(best, PROBLEM, "left")
    if overflow is not None:
        joined = joined.join(overflow, ["_a", "_h"], "left")
    else:
        joined = joined.withColumn("_more", F.lit(False))

    status = (
        F.when(F.col("_status0") != catalog.VALID, F.col("_status0"))
        .when(F.col("_a").isNull(), F.lit(catalog.UNKNOWN_TERM))
        .when(F.col("via_rid").isNotNull(), F.lit(catalog.YES))
        .otherwise(F.lit(catalog.NO))
    )
    out = joined.withColumn("status", status)
    yes = F.col("status") == catalog.YES
    hop = F.when(F.col("_inverted"), F.lit("r_has_part")).otherwise(catalog.first_hop_name(F.col("mode"), F.col("relation")))
    return out.select(
        "qid", "term_a", "relation", "term_b", "mode", "status",
        F.when(yes, F.col("proof")).alias("proof"),
        F.when(yes, F.col("via")).alias("via"),
        F.when(yes, F.col("via_label")).alias("via_label"),
        F.when(yes, F.col("via_rank")).cast("bigint").alias("via_rank"),
        F.when(yes, F.col("via_weight")).cast("int").alias("via_weight"),
        ((F.col("status") == catalog.NO) & F.coalesce(F.col("_more"), F.lit(False))).alias("truncated"),
        text.explanation(
            F.col("status"), F.col("proof"), F.col("mode"), F.col("_src"), F.col("relation"), F.col("_dst"),
            F.col("via_label"), hop,
        ).alias("explanation"),
    )


def all_proofs(nodes: DataFrame, cands: DataFrame, questions: DataFrame) -> DataFrame:
    """Every proving candidate of every question, not only the best one.

    One row per (qid, candidate): ``qid, via_rank, via_eid, via, via_weight, proof, support``,
    ``support`` counting the R edges from the candidate to nodes named B.
    """
    prepared = prepare_questions(nodes, questions)
    problems = problems_of(prepared)
    edges = search_edges(cands, problems)
    proofs = proving_candidates(nodes, edges, problems).distinct()
    support = edges[1].groupBy("node2", "_r", "_b").agg(F.count(F.lit(1)).alias("support"))
    per_problem = proofs.join(support, ["node2", "_r", "_b"], "left")
    asked = prepared.filter(F.col("_a").isNotNull() & F.col("_dst").isNotNull()).select(
        "qid", "_a", "_h", F.col("rel_id").alias("_r"), F.col("_dst").alias("_b")
    )
    return asked.join(per_problem, PROBLEM).select(
        "qid",
        F.col("rank").cast("bigint").alias("via_rank"),
        F.col("node2").alias("via_eid"),
        F.col("name2").alias("via"),
        F.col("w").cast("int").alias("via_weight"),
        "proof",
        F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"),
    )


def infer_deductive(nodes: DataFrame, cands: DataFrame, questions: DataFrame, **options) -> DataFrame:
    """Deduction questions only: A inherits R from one of its generics (first hop r_isa)."""
    return answer_questions(nodes, cands, questions.filter(F.col("mode") == catalog.MODE_DEDUCTION), **options)


def infer_inductive(nodes: DataFrame, cands: DataFrame, questions: DataFrame, **options) -> DataFrame:
    """Induction questions only: A takes R from one of its specifics (first hop r_hypo)."""
    return answer_questions(nodes, cands, questions.filter(F.col("mode") == catalog.MODE_INDUCTION), **options)


def infer_transitive(nodes: DataFrame, cands: DataFrame, questions: DataFrame, **options) -> DataFrame:
    """Transitive questions only: A R X and X R B."""
    return answer_questions(nodes, cands, questions.filter(F.col("mode") == catalog.MODE_TRANSITIVE), **options)


def infer_part_inverted(nodes: DataFrame, cands: DataFrame, questions: DataFrame, **options) -> DataFrame:
    """All questions, transitive r_has_part ones searched from B towards A."""
    return answer_questions(nodes, cands, questions, invert_has_part=True, **options)
