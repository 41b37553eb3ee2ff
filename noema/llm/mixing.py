"""Mixing sources to target weights with a ceiling on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noema import session

# Sources whose targets are sent to every task; more than that are joined by shuffling.
BROADCAST_SOURCES = 50_000
# Leading bits of a document's place that tell the pieces of a source apart.
PIECE_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: float = 3.0) -> DataFrame:
    """``source, source_size, target``: how many words the mix takes from each source.

    Sources in code-point order, null last, take ``weights`` in turn. The targets share the
    words of all sources. A source is clamped at ``max_epochs`` times its size and its excess
    goes to the others by weight, until none is above. This is the water level at which the
    clamped targets sum to the total: of the levels found by clamping the sources that fill up
    first, one after the other, the highest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    known = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    )
    # One row per source from here on.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return known.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(Window.partitionBy())).alias("target"),
    )


def _with_sources(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with what is ``known`` of their sources, null being a source of its own."""
    known = session.pin(known.withColumnRenamed("source", "_s"))
    if known.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        known = F.broadcast(known)  # else the join splits large sources while it runs
    return rows.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def _place(docs: DataFrame, seed: int) -> Column:
    """Where a document stands in the order of its source: evenly spread, and the same in every run."""
    return F.xxhash64(docs["doc_id"].cast("string"), docs["text"], F.lit(seed))


def _shares(sizes: DataFrame, weights: list[float], max_epochs: float) -> DataFrame:
    """``source, source_size, target, whole, cut, left, copies`` from rows with ``source, size, place``.

    Each document of a source is repeated ``whole`` times, and those placed before ``cut`` once more.
    Rows placed at ``cut``, of which there are ``copies``, share the ``left`` words. Running totals are
    taken over the pieces of a source first and then inside one piece, so no task sees a whole source.
    """
    most = F.floor(F.col("source_size") * F.lit(float(max_epochs)))
    targets = session.pin(
        source_targets(sizes.select("source", "size"), weights, max_epochs)
        .withColumn("wanted", F.least(F.round("target").cast("long"), most))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.expr("wanted div source_size")).otherwise(0))
        .withColumn("rest", F.col("wanted") - F.col("whole") * F.col("source_size"))
    )

    def boundary(groups: DataFrame, by: str) -> DataFrame:
        before = F.sum("words").over(Window.partitionBy("source").orderBy(by)) - F.col("words")
        reached = groups.withColumn("before", before).filter("before < rest and rest <= before + words")
        return reached.withColumn("rest", F.col("rest") - F.col("before"))

    placed = sizes.select("source", "size", "place", F.shiftright("place", 64 - PIECE_BITS).alias("piece"))
    pieces = placed.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    piece = boundary(_with_sources(pieces, targets.select("source", "rest")), "piece")
    inside = _with_sources(placed, piece.select("source", F.col("piece").alias("_piece"), "rest")).filter("piece = _piece")
    places = inside.groupBy("source", "rest", "place").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    cuts = boundary(places, "place").select(F.col("source").alias("_s"), F.col("place").alias("cut"), F.col("rest").alias("left"), "copies")
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "wanted", "rest")


def _taken(rows: DataFrame, sizes: DataFrame, weights: list[float], max_epochs: float) -> DataFrame:
    """Adds ``source_size, target, taken`` to rows with ``source, size, place``; ``sizes`` has these three alone."""
    shares = session.pin(_shares(sizes, weights, max_epochs))
    known = _with_sources(rows, shares)
    last = F.when(F.col("place") < F.col("cut"), F.col("size")).when(F.col("place") == F.col("cut"), F.col("left")).otherwise(0)
    if not shares.filter("copies > 1").isEmpty():
        # Equal rows at the cut take what is left one after the other.
        shared = F.coalesce((F.col("copies") > 1) & (F.col("place") == F.col("cut")), F.lit(False))
        in_turn = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = F.sum("size").over(in_turn) - F.col("size")
        copies = known.filter(shared).withColumn("left", F.greatest(F.lit(0), F.least("size", F.col("left") - before)))
        known = known.filter(~shared).union(copies)
    taken = (F.col("whole") * F.col("size") + last).cast("long")
    return known.withColumn("taken", taken).drop("whole", "cut", "left", "copies", "place")


def mix_sources(docs: DataFrame, weights: list[float], max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row.

    A source whose target is r times its size repeats all its documents as often as r has whole
    parts. One more repetition goes to whole documents, in an order drawn from ``seed``, until the
    target is met to the word; only the document at that point is cut. ``taken`` counts the words of
    all repetitions. Reruns agree. Null and empty texts have no words and take none. A null source is
    a source of its own. Rows with a null or repeated doc_id are taken like others. Other columns are
    left out.
    """
    sizes = session.pin(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(docs["text"]).alias("size"), _place(docs, seed).alias("place")
    ))
    return _taken(sizes, sizes.select("source", "size", "place"), weights, max_epochs)


def write_out_mix(docs: DataFrame, weights: list[float], max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: each document once per repetition, with all its columns and ``repetition``.

    Repetitions count from 1. In each source, at most one document's last repetition holds only the
    first words of the text; white space before the first word of such a part goes. Documents of which the mix takes no word are left out.
    """
    names = [c for c in docs.columns if c != "repetition"]
    rows = docs.select(
        F.struct(*names).alias("row"), "doc_id", F.col("source").cast("string").alias("source"), word_count(docs["text"]).alias("size"),
        _place(docs, seed).alias("place"),
    )
    mixed = _taken(rows, session.pin(rows.select("source", "size", "place")), weights, max_epochs).filter("taken > 0")
    mixed = mixed.withColumn("repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    words = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), ""))
    return mixed.select(*(text.alias(c) if c == "text" else F.col(f"row.{c}") for c in names), "repetition")
