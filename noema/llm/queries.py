"""Jobs of the corpus preparation over a folder of tables, one function each."""

from __future__ import annotations

import os
import warnings
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noema.llm import contamination, mixing, quality, repeats, secrets, simhash, surrogates, tokens, topk, toxicity, urls, whitening
from noema.llm.findings import made_up_findings
from noema.llm.vectors import whole_vectors

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones, as a digest."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside benchmark passages, and whether they make it contaminated."""
    found = contamination.benchmark_matches(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=13, near=20
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, none more than three times."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def tokenizer_json(folder: str | None = None) -> str:
    """The content of the byte-level tokenizer's file in ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counted = tokens.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_json())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on hosts and paths."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the ids is held out from learning, to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to keep, with the counts that decide it."""
    judged = quality.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with made-up values in the place of personal data."""
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates, from the session setting ``spark.noema.surrogateKey``.

    Without the setting a random key is drawn, so nobody can work the surrogates out again, but the
    next run chooses others.
    """
    key = spark.conf.get("spark.noema.surrogateKey", None)
    if not key:
        warnings.warn("spark.noema.surrogateKey isn't set: surrogates will differ from run to run", stacklevel=2)
    return key or token_hex(32)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that may be a credential, with the verdict on it."""
    docs = _table(spark, tables_dir, "documents")
    return secrets.find_secrets(docs, docs["source"], made_up_findings(spark))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by inner products of components in 256ths."""
    vectors = whole_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=256)
    best = topk.top_k(vectors, vectors.filter("id % 50 = 0"), k=5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's coordinates along the 16 strongest components, all of variance one."""
    vectors = whole_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=64, shift=1_000_000)
    return whitening.whiten(vectors, components=16).withColumnRenamed("id", "vec_id")
