"""Question-side lookups: relations and terms as typed, stored facts, fan-out, suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noema import catalog, session
from noema.functions import text
from noema.operators import graph as g
from noema.operators import inference as inf
from noema.operators.sieve import sift


def resolve_relations(questions: DataFrame) -> DataFrame:
    """Each relation string typed in questions, its catalogue id, and how many questions use it."""
    return (
        questions.filter(F.col("relation").isNotNull())
        .select("relation", "qid")
        .distinct()
        .groupBy("relation")
        .agg(F.count(F.lit(1)).alias("questions"))
        .select("relation", catalog.relation_id(F.col("relation")).alias("rel_id"), "questions")
    )


def question_terms(questions: DataFrame) -> DataFrame:
    """Distinct non-null terms typed as term_a or term_b."""
    a = questions.select(F.col("term_a").alias("term"))
    b = questions.select(F.col("term_b").alias("term"))
    return a.union(b).filter(F.col("term").isNotNull()).distinct()


def resolve_terms(nodes: DataFrame, questions: DataFrame) -> DataFrame:
    """Each typed term, the smallest eid named exactly like it, and how many nodes are."""
    return g.resolve_terms(nodes, question_terms(questions)).select("term", "eid", "homonyms")


def question_dedupe(questions: DataFrame) -> DataFrame:
    """Identical questions asked several times: asks, first qid and time, distinct sessions."""
    once = questions.distinct()
    return once.groupBy("term_a", "relation", "term_b", "mode").agg(
        F.count(F.lit(1)).alias("asks"),
        F.min("qid").alias("first_qid"),
        F.min("asked_at").alias("first_asked_at"),
        F.countDistinct("session_id").alias("sessions"),
    )


def question_status_summary(answers: DataFrame) -> DataFrame:
    """Answers counted by mode and status, with label and rank statistics of the yes rows."""
    yes = F.col("status") == catalog.YES
    return answers.groupBy("mode", "status").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum((yes & (F.col("via_label") != F.col("via"))).cast("long")).alias("labelled"),
        F.avg(F.when(yes, F.col("via_rank"))).alias("mean_rank"),
        F.max(F.when(yes, F.col("via_rank"))).alias("max_rank"),
    ).select(
        "mode", "status", "questions", F.coalesce("labelled", F.lit(0)).cast("bigint").alias("labelled"),
        F.col("mean_rank").cast("double"), F.col("max_rank").cast("bigint"),
    )


def _valid_resolved(nodes: DataFrame, questions: DataFrame) -> DataFrame:
    prepared = inf.prepare_questions(nodes, questions)
    return prepared.filter((F.col("_status0") == catalog.VALID) & F.col("_a").isNotNull())


def stored_fact_lookup(nodes: DataFrame, cands: DataFrame, questions: DataFrame) -> DataFrame:
    """Whether the asked fact A R B is itself stored, with its heaviest edge."""
    q = _valid_resolved(nodes, questions).select("qid", "_a", F.col("rel_id").alias("_r"), F.col("term_b").alias("_b"))
    facts = cands.select(
        F.col("node1").alias("_a"), F.col("type").alias("_r"), F.col("name2").alias("_b"), "rid", "w"
    )
    heaviest_first = F.when(F.col("w").isNull(), F.lit(2**62)).otherwise(-F.col("w").cast("bigint"))
    best = (
        q.join(facts, ["_a", "_r", "_b"])
        .groupBy("qid")
        .agg(F.min(F.struct(heaviest_first.alias("k"), F.col("rid"), F.col("w"))).alias("_best"))
    )
    return q.join(best, "qid", "left").select(
        "qid", F.col("_best").isNotNull().alias("stored"), F.col("_best.rid").alias("rid"), F.col("_best.w").cast("int").alias("w")
    )


def candidate_fanout(nodes: DataFrame, cands: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per valid resolved question: first-hop candidates faced, and the rank that proved it."""
    q = _valid_resolved(nodes, questions).select("qid", "mode", "_a", "_h")
    deg = cands.groupBy(F.col("node1").alias("_a"), F.col("type").alias("_h")).agg(F.count(F.lit(1)).alias("candidates"))
    proved = answers.filter(F.col("status") == catalog.YES).select("qid", F.col("via_rank").alias("proved_rank"))
    return q.join(deg, ["_a", "_h"], "left").join(proved, "qid", "left").select(
        "qid", "mode", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("proved_rank").cast("bigint"),
    )


def out_edges(nodes: DataFrame, edges: DataFrame, questions: DataFrame, types: tuple[int, ...] = (6, 9, 28)) -> DataFrame:
    """Stored outgoing edges of the given types for every term asked about as term_a."""
    asked = questions.filter(F.col("term_a").isNotNull()).select(F.col("term_a").alias("term")).distinct()
    resolved = g.resolve_terms(nodes, asked).filter(F.col("eid").isNotNull()).select("term", F.col("eid").alias("node1"))
    return resolved.join(edges.filter(F.col("type").isin(*types)), "node1").select(
        "term", F.col("type").alias("rel_id"), "rid", "node2", "w"
    )


def neighbourhood(
    nodes: DataFrame, edges: DataFrame, terms_df: DataFrame, relation: int | None = None
) -> DataFrame:
    """All edges touching each term, outgoing then incoming; a self-loop counts once, as out.

    ``relation`` keeps only edges of that type, as a dump page for one relation shows.
    """
    if relation is not None:
        edges = edges.filter(F.col("type") == relation)
    resolved = g.resolve_terms(nodes, terms_df.select("term").distinct()).filter(F.col("eid").isNotNull())
    r = resolved.select("term", F.col("eid").alias("_eid"))
    outgoing = r.join(edges, F.col("node1") == F.col("_eid")).withColumn("direction", F.lit("out"))
    incoming = (
        r.join(edges, F.col("node2") == F.col("_eid"))
        .filter(F.col("node1") != F.col("_eid"))
        .withColumn("direction", F.lit("in"))
    )
    cols = ["term", "rid", "node1", "node2", "type", "w", "direction"]
    return outgoing.select(*cols).unionByName(incoming.select(*cols))


def suggest_terms(nodes: DataFrame, answers: DataFrame) -> DataFrame:
    """For unknown terms, the nodes whose names match up to case, accents and spacing."""
    unknown = answers.filter((F.col("status") == catalog.UNKNOWN_TERM) & F.col("term_a").isNotNull()).select(
        "qid", "term_a", text.fold(F.col("term_a")).alias("_key")
    )
    keyed = nodes.select("eid", "name", text.fold(F.col("name")).alias("_key"))
    return unknown.join(keyed, "_key").select("qid", "term_a", "eid", "name")


def homonym_answers(nodes: DataFrame, cands: DataFrame, questions: DataFrame) -> DataFrame:
    """Each valid question whose term_a names several nodes, answered once per such node.

    One row per (qid, eid): ``status`` ('yes' or 'no'), ``proof``, ``via``, ``via_rank``,
    and ``agrees``, true when the answer equals the one from the smallest eid (the node
    the question resolves to), so it shows where that choice hides a different answer.
    """
    v = inf.validate_questions(questions).filter(F.col("status") == catalog.VALID)
    counts = g.name_index(nodes).filter(F.col("homonyms") >= 2).select(F.col("name").alias("term_a"))
    per_node = (
        v.join(counts, "term_a", "left_semi")
        .join(nodes.select(F.col("name").alias("term_a"), F.col("eid").alias("_a")), "term_a")
        .withColumn("_h", catalog.first_hop_relation(F.col("mode"), F.col("rel_id")))
        .select("qid", "_a", "_h", F.col("rel_id").alias("_r"), F.col("term_b").alias("_b"))
    )
    per_node = session.pin(per_node)
    problems = per_node.filter(F.col("_b").isNotNull()).select(*inf.PROBLEM).distinct()
    best = inf.best_proofs(inf.proving_candidates(nodes, inf.search_edges(cands, problems), problems))
    answered = per_node.join(best, inf.PROBLEM, "left").select(
        "qid", F.col("_a").alias("eid"),
        F.when(F.col("via_rid").isNotNull(), F.lit(catalog.YES)).otherwise(F.lit(catalog.NO)).alias("status"),
        "proof", "via", F.col("via_rank").cast("bigint").alias("via_rank"),
    )
    first = answered.groupBy("qid").agg(F.min(F.struct("eid", "status", "via")).alias("_first"))
    same = (F.col("status") == F.col("_first.status")) & F.col("via").eqNullSafe(F.col("_first.via"))
    return answered.join(first, "qid").select("qid", "eid", "status", "proof", "via", "via_rank", same.alias("agrees"))


def question_hub_load(nodes: DataFrame, cands: DataFrame, questions: DataFrame) -> DataFrame:
    """Per start node of valid questions: the load its questions put on the search.

    ``questions`` (distinct qid), ``searches`` (distinct (A, H, R, B)), ``list_rows``
    (rows read if every search expanded A's candidate list) and ``searched_rows`` (rows
    read when each search walks the smaller of A's list and B's in-list).
    """
    prepared = _valid_resolved(nodes, questions)
    searches = prepared.filter(F.col("_dst").isNotNull()).select(
        "_a", "_h", F.col("rel_id").alias("_r"), F.col("_dst").alias("_b")
    ).distinct()
    sized = (
        searches.join(g.out_degree(cands).select(F.col("node1").alias("_a"), F.col("type").alias("_h"), "out_n"), ["_a", "_h"], "left")
        .join(g.in_degree(cands).select(F.col("type").alias("_r"), F.col("name2").alias("_b"), "in_n"), ["_r", "_b"], "left")
        .join(g.name_index(nodes).select(F.col("name").alias("_b"), "homonyms"), "_b", "left")
        .select(
            "_a",
            F.coalesce("out_n", F.lit(0)).alias("_out"),
            (F.coalesce("in_n", F.lit(0)) + F.coalesce("homonyms", F.lit(0))).alias("_back"),
        )
        .groupBy("_a")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.sum("_out").alias("list_rows"),
            F.sum(F.least("_out", "_back")).alias("searched_rows"),
        )
    )
    asked = prepared.groupBy("_a").agg(F.count(F.lit(1)).alias("questions"))
    names = nodes.select(F.col("eid").alias("_a"), "name")
    return asked.join(sized, "_a", "left").join(names, "_a").select(
        F.col("_a").alias("eid"), "name", F.col("questions").cast("bigint"),
        F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
        F.coalesce("list_rows", F.lit(0)).cast("bigint").alias("list_rows"),
        F.coalesce("searched_rows", F.lit(0)).cast("bigint").alias("searched_rows"),
    )


def _labelled_questions(nodes: DataFrame, questions: DataFrame) -> DataFrame:
    """The questions that name a word sense, with ``label_a`` and ``label_b``."""
    named = F.coalesce(text.sense_id(F.col("term_a")), text.sense_id(F.col("term_b"))).isNotNull()
    asked = questions.filter(named).select("qid", "term_a", "relation", "term_b", "mode").distinct()
    return g.label_senses(nodes, g.label_senses(nodes, asked, "term_a", "label_a"), "term_b", "label_b")


def _by_label(asked: DataFrame) -> DataFrame:
    return asked.select("qid", F.col("label_a").alias("term_a"), "relation", F.col("label_b").alias("term_b"), "mode")


def sense_links(links: DataFrame, nodes: DataFrame, questions: DataFrame) -> DataFrame:
    """The links that ``sense_questions`` can need, as typed or by label, and few others."""
    asked = session.pin(_labelled_questions(nodes, questions))
    labels = g.label_senses(nodes).select("eid", F.col("label").alias("name"))
    return sift(links, *inf.asked_ends(nodes, asked), *inf.asked_ends(labels, _by_label(asked)))


def sense_questions(nodes: DataFrame, cands: DataFrame, questions: DataFrame) -> DataFrame:
    """The questions that name a word sense (``avocat>14``), answered as typed and by label.

    By label, every node and term goes by its readable form (``avocat>(fruit)``); one whose sense
    doesn't resolve keeps its own text. ``blocked`` marks questions that only the label answers.
    """
    asked = session.pin(_labelled_questions(nodes, questions))
    labels = session.pin(g.label_senses(nodes).select("eid", F.col("label").alias("name")))
    by_label = cands.drop("name2").join(labels.select(F.col("eid").alias("node2"), F.col("name").alias("name2")), "node2")
    relabelled = _by_label(asked)
    typed = inf.answer_questions(nodes, cands, asked).select("qid", F.col("status").alias("typed_status"))
    labelled = inf.answer_questions(labels, by_label, relabelled).select("qid", F.col("status").alias("label_status"))
    blocked = (F.col("label_status") == catalog.YES) & (F.col("typed_status") != catalog.YES)
    return asked.join(typed, "qid").join(labelled, "qid").select(
        "qid", "term_a", "term_b", "label_a", "label_b", "typed_status", "label_status", blocked.alias("blocked")
    )
