"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the one before kept. Stages
are written to the shared folder as Parquet and read again, so a lost executor costs at most the
stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import containment, language, packing, personal_data, simhash
from podium.llm.jobs import tokenizer_file
from podium.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those whose language cannot be told."""
    model = language.learn_languages(docs)
    if model is None:
        return docs
    return docs.where(~language.predicted_language(model, F.col("text"))["ambiguous"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-copies."""
    return simhash.keep_first_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return containment.drop_containing(docs, items)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; all documents stay."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark items", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
