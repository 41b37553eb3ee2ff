"""Quality verdicts: plain counts of bad signs, then a calibrated n-gram model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noema import session
from noema.llm import logistic
from noema.llm.arrow import with_results
from noema.llm.words import WordHashes, covered, mix, run_hashes

# Labelled documents a model is fitted on, and buckets for hashed word and character n-grams.
SAMPLE_ROWS = 6_000
BUCKETS = 2_048
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
# Bytes of a text whose character n-grams are hashed at once.
SLICE = 1_000_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _counts(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 5:
        runs, _, start = run_hashes(hashes, [len(words)], 5)
        order = np.argsort(runs, kind="stable")
        same = np.diff(runs[order]) == 0
        if same.any():
            again = np.append(same, False) | np.append(False, same)
            repeated = int(covered(start[order[again]], 5, len(words)).sum())
    return (
        len(words), len(text.translate(None, BLANKS).decode()), sum(text.count(bytes([c])) for c in SYMBOLS),
        len(lines) - len(set(lines)), repeated,
    )


def ngram_shares(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """Shares of hashed words and word pairs, then of hashed byte triples, over ``BUCKETS`` each."""
    out = np.zeros(2 * BUCKETS)
    if len(hashes):
        grams = np.concatenate([hashes, mix(hashes[:-1] + hashes[1:] * np.uint64(3))])
        out[:BUCKETS] = np.bincount((grams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS) / len(grams)
    for at in range(0, len(text) - 2, SLICE):
        b = np.frombuffer(text[at : at + SLICE + 2], np.uint8).astype(np.uint32)
        triples = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
        out[BUCKETS:] += np.bincount(triples >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    out[BUCKETS:] /= max(1, len(text) - 2)
    return out


@dataclass
class Model:
    """Weights of the n-gram shares, and the line that turns their sum into a probability."""

    weights: np.ndarray
    intercept: float
    calibration: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id, quality``) on at most ``most`` labelled documents.

    A quarter of them is kept from the regression and calibrates its probabilities. With labels of
    one kind only, or none, the model has no opinion and gives one half or more to every text.
    """
    sample = F.broadcast(logistic.labelled_sample(labels, "quality", most))  # 16 bytes a row
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(sample, "doc_id")

    def work() -> Callable[[list[bytes]], list]:
        cache = WordHashes()
        return lambda rows: [pa.array([ngram_shares(t, cache.of(t.split())).tolist() for t in rows], pa.list_(pa.float64()))]

    shares = session.pin(
        with_results(texts, ["doc_id", "label"], "shares array<double>", work)
        .select(F.col("row.label").cast("double").alias("label"), array_to_vector("shares").alias("features"),
                (F.pmod(F.xxhash64("row.doc_id", F.lit(2)), F.lit(4)) == 0).alias("aside"))
    )
    kinds = {tuple(r) for r in shares.select("aside", "label").distinct().collect()}
    if len(kinds) < 4:
        return Model(np.zeros(2 * BUCKETS), 0.0, np.zeros(2))
    learned = LogisticRegression(regParam=0.01, maxIter=40).fit(shares.filter("not aside"))
    rows = learned.transform(shares.filter("aside")).select("rawPrediction", "label").collect()
    raw = np.array([[r.rawPrediction[1]] for r in rows])
    return Model(
        learned.coefficients.toArray(), float(learned.intercept),
        logistic.fit(raw, np.array([r.label for r in rows]), ridge=1e-3),
    )


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, five counts, ``base_failed, quality, kept`` for every row.

    ``word_chars`` counts the characters of words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, and ``n_repeat_words`` the
    words inside five-word windows that the text has twice or more. A text with under 10 words, or
    over a fifth of them repeated, fails at once. The others are kept if ``quality``, the calibrated
    probability of being good, reaches ``threshold``. Null and empty texts have no words and
    fail. Each row is judged by itself, whatever its doc_id. Other columns are left out.
    """
    model = fit(docs, labels)

    def work() -> Callable[[list[bytes]], list]:
        cache = WordHashes()

        def judge(texts: list[bytes]) -> list:
            counts, raw = [], []
            for text in texts:
                words = text.split()
                hashes = cache.of(words)
                counts.append(_counts(text, words, hashes))
                raw.append(model.intercept + ngram_shares(text, hashes) @ model.weights)
            quality = logistic.predict(model.calibration, np.array(raw).reshape(-1, 1))
            return [*(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(quality, pa.float64())] if texts else [
                *(pa.array([], pa.int64()) for _ in COUNTS), pa.array([], pa.float64())]

        return judge

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", quality double"
    return with_results(docs, ["doc_id"], schema, work).select(
        "row.doc_id", *COUNTS, failed.alias("base_failed"), "quality", (~failed & (F.col("quality") >= threshold)).alias("kept")
    )
