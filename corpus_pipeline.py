"""From raw documents to a training mix: five stages, each written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noema import session
from noema.llm import contamination, mixing, simhash, surrogates, toxicity
from noema.llm.queries import SOURCE_WEIGHTS, surrogate_key


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` brought up to date."""
    changed = surrogates.replace_personal_data(docs, surrogate_key(spark))
    size = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", size)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents repeated, in part or whole, as the weights of sources ask."""
    return mixing.write_out_mix(docs, SOURCE_WEIGHTS, max_epochs=3.0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("contamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the mix.

    Each stage reads what the one before it wrote, so a lost executor costs no more than part of a stage.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = session.run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
