"""Benchmark passages inside training texts, found in a stored positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noema import session
from noema.llm.postings import postings, term_lists
from noema.plans.common import write_table

# Posting lists intersected first: those of a window's rarest terms.
LEADS = 3


def _leads(passages: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """``passage, need, offset, term``: the rarest terms of every window whose terms all occur.

    Overlapping windows mostly share their rarest terms, so that a passage has few of them.
    """
    counts = index.filter("term is not null").groupBy("term").agg(F.count("*").alias("n"))
    placed = passages.select("passage", F.posexplode("terms").alias("offset", "term")).join(counts, "term", "left")
    size = F.least(F.lit(window), F.size("terms"))

    def rarest(at: Column) -> Column:
        part = F.slice("terms", at + 1, size)
        by_count = F.array_sort(F.transform(part, lambda t: F.struct(t["n"], t["offset"], t["term"])))
        return F.when(F.forall(part, lambda t: t["n"].isNotNull()), F.slice(by_count, 1, LEADS))

    lists = placed.groupBy("passage").agg(F.array_sort(F.collect_list(F.struct("offset", "term", "n"))).alias("terms"))
    starts = F.transform(F.sequence(F.lit(0), F.size("terms") - size), rarest)
    leads = F.explode(F.flatten(F.filter(starts, lambda s: s.isNotNull())))
    return (
        lists.select("passage", F.least(F.lit(LEADS), size).alias("need"), leads.alias("lead"))
        .select("passage", "need", "lead.offset", "lead.term").distinct()
    )


def _runs(found: DataFrame) -> DataFrame:
    """``passage, text, at, first, n``: runs of neighbouring offsets that hold a whole window.

    ``found`` has the offsets of a passage whose terms were met, for each frame ``at`` of a text.
    """
    frame = ["passage", "text", "at"]
    nth = F.row_number().over(Window.partitionBy(*frame).orderBy("offset"))
    return (
        found.withColumn("run", F.col("offset") - nth).groupBy(*frame, "size", "run")
        .agg(F.min("offset").alias("first"), F.count("*").alias("n")).filter("n >= size").select(*frame, "first", "n")
    )


def _exact(index: DataFrame, hits: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """``passage, text, start, stop``: stretches of texts that repeat a window or more word for word.

    Each posting, moved back by its term's offset, tells where the passage would begin. Where the
    lists of enough rare terms agree, those of all its terms are compared.
    """
    begins = (F.col("place") - F.col("offset")).alias("at")
    agreed = hits.groupBy("passage", "text", "need", begins).count().filter("count >= need")
    spots = write_table(agreed.select("passage", "text", "at"), f"{folder}/spots")
    expected = spots.join(terms, "passage").withColumn("place", F.col("at") + F.col("offset"))
    lists = index.join(spots.select("text").distinct(), "text", "left_semi")
    runs = _runs(expected.join(lists, ["text", "place", "term"]))
    start = F.col("at") + F.col("first")
    return runs.select("passage", "text", start.alias("start"), (start + F.col("n")).alias("stop"))


def _close(index: DataFrame, hits: DataFrame, terms: DataFrame, exact: DataFrame, near: int, folder: str) -> DataFrame:
    """``passage, text`` where all words of a window lie within ``near`` words, beyond the ``exact`` pairs.

    Texts are laid out in overlapping cells of twice that length, so that each such stretch lies in
    the cell of its first word.
    """
    cell = F.floor(F.col("place") / near)
    cells = F.explode(F.array(cell, cell - 1)).alias("cell")
    together = (
        hits.select("passage", "text", "need", "offset", cells).distinct()
        .groupBy("passage", "text", "need", "cell").count().filter("count >= need")
        .join(exact.select("passage", "text").distinct(), ["passage", "text"], "left_anti")
    )
    spots = write_table(together.select("passage", "text", "cell"), f"{folder}/close_spots")
    lists = index.join(spots.select("text").distinct(), "text", "left_semi").select("text", "place", "term", cells)
    inside = lists.join(spots, ["text", "cell"]).join(terms, ["passage", "term"])
    firsts = inside.filter(cell == F.col("cell")).select("passage", "text", "cell", F.col("place").alias("at")).distinct()
    found = inside.join(firsts, ["passage", "text", "cell"]).filter(f"place >= at and place < at + {near}")
    return _runs(found.select("passage", "text", "at", "offset", "size").distinct()).select("passage", "text").distinct()


def _search(docs: DataFrame, key: Column, benchmark: DataFrame, window: int, near: int) -> DataFrame:
    """``key, n_words, n_hit, items, near_items`` for every row of ``docs``."""
    folder = session.run_dir(docs.sparkSession, "benchmark_search")
    named = benchmark.filter(benchmark["item_id"].isNotNull() & benchmark["text"].isNotNull())
    lists = term_lists(named, named["item_id"].cast("string")).filter(F.size("terms") > 0)
    items = write_table(lists.select(F.col("key").alias("item"), F.xxhash64("terms").alias("passage"), "terms"), f"{folder}/items")
    passages = write_table(items.select("passage", "terms").dropDuplicates(["passage"]), f"{folder}/passages")
    terms = passages.select(
        "passage", F.least(F.lit(window), F.size("terms")).alias("size"), F.posexplode("terms").alias("offset", "term")
    )

    index = write_table(postings(docs, key, terms), f"{folder}/postings")
    leads = write_table(_leads(passages, index, window), f"{folder}/leads")
    hits = index.join(leads, "term")
    exact = write_table(_exact(index, hits, terms, folder), f"{folder}/exact")

    def listed(pairs: DataFrame, name: str) -> DataFrame:
        named = pairs.select("passage", "text").distinct().join(items.select("passage", "item"), "passage")
        return named.groupBy("text").agg(F.array_sort(F.collect_set("item")).alias(name))

    earlier = Window.partitionBy("text").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    stretches = exact.select("text", "start", "stop").distinct().withColumn("covered", F.max("stop").over(earlier))
    fresh = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", "covered"))
    results = stretches.groupBy("text").agg(F.sum(fresh).alias("n_hit")).join(listed(exact, "items"), "text", "full")
    if near:
        pairs = exact.select("passage", "text").union(_close(index, hits, terms, exact, near, folder))
        results = results.join(listed(pairs, "near_items"), "text", "full")
    else:
        results = results.withColumn("near_items", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<string>")
    return index.filter("term is null").join(results, "text", "left").select(
        "key", F.col("place").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, near: int = 0) -> DataFrame:
    """``doc_id, n_words, n_hit, items, near_items`` for every row of ``docs``.

    A window is ``window`` consecutive words of a benchmark item, or the whole of a shorter item.
    ``n_hit`` counts the words of the document inside any exact occurrence of a window, ``items``
    lists the ids of the items concerned. With ``near`` above 0, ``near_items`` lists the items
    with a window whose words all lie within ``near`` consecutive words of the document, in any
    order; items with exact matches are among them.

    The postings of all terms that the benchmark uses are written to the shared folder. The search
    joins them with the benchmark's rarest terms first; both sides are distributed tables. Terms
    are compared by 64-bit hashes. Null and empty texts have no words; items without words or
    without an id match nothing. Rows with null or repeated ids are judged one by one. Other
    columns are left out.
    """
    return _search(docs, docs["doc_id"], benchmark, window, near).withColumnRenamed("key", "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that don't hold ``percent`` of benchmark words or more.

    Rows with the same text share one verdict, so the texts' digests lead back to the rows.
    """
    digest = F.unhex(F.md5(docs["text"].cast("string")))
    found = _search(docs, digest, benchmark, window, 0)
    bad = found.filter((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)).select("key").distinct()
    return docs.join(bad, digest == bad["key"], "left_anti")
