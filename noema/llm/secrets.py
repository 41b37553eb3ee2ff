"""Credentials in texts: broad candidates, then a random forest that removes false alarms."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noema import session
from noema.operators.sieve import sift

_NAMES = r"token|secret|passw(?:or)?d|passwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth"
CREDENTIAL = rf"(?i)({_NAMES})"
# A credential's name up to the value that it is given.
_GIVEN = rf"(?i:{_NAMES})(?:s|[_-]\w{{0,20}})?[\"'`]?\s{{0,3}}[=:]{{1,2}}>?\s{{0,3}}"
_KEY = "[A-Za-z0-9+/_-]"
_PADDED = "(?![A-Za-z0-9+/_=-])"
CANDIDATE = "|".join((
    # The value of a credential's name: in a query string, in quotes, or up to the next blank.
    rf"(?<==)(?<=[?&][\w-]{{0,20}}(?i:{_NAMES})[\w-]{{0,20}}=)[^\s&#\"'<>]++",
    rf"(?<=\")(?<={_GIVEN}\")[^\"\r\n]++(?=\")",
    rf"(?<=')(?<={_GIVEN}')[^'\r\n]++(?=')",
    rf"(?<=[=:>\s\"'`])(?<={_GIVEN}[\"'`]?)[^\s\"'`=:>]\S*?(?=[,;.)\]}}\"'`]{{0,3}}(?:\s|$))",
    # At least 16 of the characters that keys and tokens are made of, padding included, with a digit.
    rf"(?<!{_KEY})(?=[A-Za-z+/_-]*+[0-9])(?={_KEY}{{16}}|{_KEY}{{15}}={_PADDED}|{_KEY}{{14}}=={_PADDED}){_KEY}++(?:={{1,2}}{_PADDED})?",
))
HARMLESS_PATH = r"(?i)(test|example|sample|fixture|mock|docs?)s?([/._-]|$)"
# Names of values that look like secrets and are public.
PUBLIC = r"(?i)\b(commit|sha\d*|md5|checksum|digest|hash|etag|revision|build|request|uuid|guid|id|order|invoice|card|number|version)\b"
# A pair of letters as in words, a consonant next to a vowel.
SPOKEN = "(?i)(?=[aeiouy][b-df-hj-np-tv-xz]|[b-df-hj-np-tv-xz][aeiouy])"
# Texts that have to use a word for it to belong to the dictionary.
USES = 3
# Labelled findings that a forest is fitted on, and characters kept on either side of a candidate.
SAMPLE_ROWS = 20_000
NEIGHBOURS = 60
FEATURES = [
    "length", "digits", "capitals", "changes", "spoken", "variety", "dictionary", "harmless_path", "credential_near", "public_near",
    "assigned", "quoted",
]


def _texts(docs: DataFrame) -> DataFrame:
    """``text_key, between, values``: each text that has candidates once, cut at them."""
    text = F.col("text").cast("string")
    return docs.filter(text.rlike(CANDIDATE)).select(F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text")).dropDuplicates(["text_key"]).select(
        "text_key", F.split("text", CANDIDATE, -1).alias("between"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values")
    )


def _places(texts: DataFrame) -> DataFrame:
    """``text_key, n, start, value, before, after``: the candidates of each text in order.

    Where one starts follows from a running sum of what lies before it.
    """
    gaps = F.transform("between", lambda b: F.struct(F.length(b).cast("long").alias("gap"), F.right(b, F.lit(NEIGHBOURS)).alias("before")))
    after = F.transform(F.slice("between", F.lit(2), F.size("values")), lambda b: F.left(b, F.lit(NEIGHBOURS)))
    pieces = texts.select("text_key", F.posexplode(F.arrays_zip(gaps.alias("gaps"), F.col("values"), after.alias("after"))).alias("n", "piece"))
    pieces = pieces.filter("piece.values is not null").select("text_key", "n", "piece.gaps.gap", "piece.gaps.before", "piece.after", F.col("piece.values").alias("value"))
    so_far = Window.partitionBy("text_key").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return pieces.withColumn("start", F.sum(F.col("gap") + F.length("value")).over(so_far) - F.length("value") + 1).drop("gap")


def _in_words(places: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``text_key, n, known``: how many letters of each candidate belong to words that at least ``USES`` texts use.

    All different texts of ``docs`` count, with and without candidates; what lies in a candidate is no use of a word.
    """
    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]{4,}"), F.lit(0))

    runs = places.select("text_key", "n", F.explode(words(F.regexp_replace("value", "(?<=[a-z])(?=[A-Z])", " "))).alias("word"))
    asked = session.pin(runs.select("word").distinct())
    text = F.col("text").cast("string")
    whole = docs.filter(text.isNotNull()).select(F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"))
    # Every row counts where it is read, which leaves few words to bring together. What is too much is taken off again: all
    # but one of equal texts, and all texts with candidates, since only what lies between their candidates counts.
    surplus = whole.groupBy("text_key").agg(F.count(F.lit(1)).alias("rows")).join(texts.select("text_key", F.lit(1).alias("kept")), "text_key", "left")
    surplus = surplus.select("text_key", (F.coalesce(F.col("kept"), F.lit(0)) + F.col("rows") - 1).alias("rows")).filter("rows > 0")
    repeated = sift(whole, surplus.select("text_key")).dropDuplicates(["text_key"]).join(surplus, "text_key")
    counted = whole.select(F.lit(1).cast("long").alias("rows"), "text").unionByName(repeated.select((-F.col("rows")).alias("rows"), "text"))
    counted = counted.unionByName(texts.select(F.lit(1).cast("long").alias("rows"), F.array_join("between", " ").alias("text")))
    used = sift(counted.select("rows", F.explode(F.array_distinct(words(F.col("text")))).alias("word")), asked)
    dictionary = used.groupBy("word").agg(F.sum("rows").alias("uses")).filter(F.col("uses") >= USES)
    return runs.join(dictionary, "word", "left_semi").groupBy("text_key", "n").agg(F.sum(F.length("word")).alias("known"))


def candidates(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, in ``row``, and ``start, value`` and the ``FEATURES`` of every candidate.

    ``docs`` holds ``text, path`` and what else should stay; ``path`` says where a text comes from. ``start``
    counts characters from 1. Equal texts are searched once. No step takes more than a pass over a text.
    """
    texts = session.pin(_texts(docs))
    places = session.pin(_places(texts))
    found = places.join(_in_words(places, texts, docs), ["text_key", "n"], "left")
    size = F.length("value").cast("double")
    found = found.select(
        "text_key", "start", "value", size.alias("length"),
        (F.regexp_count("value", F.lit("[0-9]")) / size).alias("digits"),
        (F.regexp_count("value", F.lit("[A-Z]")) / size).alias("capitals"),
        (F.regexp_count("value", F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")) / size).alias("changes"),
        (F.regexp_count("value", F.lit(SPOKEN)) / size).alias("spoken"),
        F.size(F.array_distinct(F.split("value", ""))).cast("double").alias("variety"),
        (F.coalesce("known", F.lit(0)) / size).alias("dictionary"),
        F.col("before").rlike(CREDENTIAL).cast("double").alias("credential_near"),
        F.col("before").rlike(PUBLIC).cast("double").alias("public_near"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
        (F.col("before").rlike(r"[\"']$") & F.col("after").rlike(r"^[\"']")).cast("double").alias("quoted"),
    )
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("text_key"),
        F.coalesce(F.col("path").rlike(HARMLESS_PATH), F.lit(False)).cast("double").alias("harmless_path"),
    )
    return rows.join(found, "text_key").drop("text_key")


def fit(findings: DataFrame, most: int = SAMPLE_ROWS) -> PipelineModel | None:
    """A forest over ``FEATURES`` from findings labelled ``is_secret``, at most ``most`` of them.

    None if the labels are all alike, since there is nothing to tell apart then.
    """
    sample = findings.select("is_secret", *FEATURES, F.xxhash64("value", "start").alias("h")).orderBy("h").limit(most)
    sample = session.pin(sample.withColumn("label", F.col("is_secret").cast("double")))
    if sample.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=7, featureSubsetStrategy="sqrt")
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def find_secrets(docs: DataFrame, path: Column, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, start, length, value_sha256, score, is_secret`` for every candidate in every text.

    ``labelled`` holds findings to learn from, as ``text, path, secret``: a candidate in such a text is a secret
    if it equals ``secret`` and a false alarm otherwise. Where there is nothing to learn, no
    candidate is ruled out and scores are null. Null and empty texts have no candidates. Every row is searched,
    whatever its doc_id, so repeated rows repeat their findings. Values are given as hashes only.
    """
    own = docs.select(F.lit(False).alias("labelled"), F.col("doc_id"), F.lit(None).cast("string").alias("secret"), path.cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    examples = labelled.select(F.lit(True).alias("labelled"), F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "secret", "path", "text")
    # Both are measured together, so that one dictionary serves for both.
    found = session.pin(candidates(own.unionByName(examples)))
    model = fit(found.filter("row.labelled").withColumn("is_secret", F.coalesce(F.col("value") == F.col("row.secret"), F.lit(False))))
    found = found.filter("not row.labelled")
    if model is None:
        scored = found.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "row.doc_id", "start", F.col("length").cast("long").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score",
        F.coalesce(F.col("score") >= threshold, F.lit(True)).alias("is_secret"),
    )
