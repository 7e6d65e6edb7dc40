"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    containment,
    grades,
    language,
    licences,
    minhash,
    packing,
    personal_data,
    phrases,
    quality_rules,
    search,
    simhash,
    tokenfiles,
)
from podium.session import new_work_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and gives each one's place and checksum."""
    files = new_work_folder(spark, "token-files")
    tokenfiles.write_token_files(
        _read(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return tokenfiles.read_token_files(
        spark, files, "ids_crc32 bigint", tokenfiles.ids_crc32
    ).withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences of at most 4,096 tokens."""
    return packing.pack_documents(
        _read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-copies."""
    groups = simhash.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fifth."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.predicted_language(model, F.col("text")).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its five-word shingles found."""
    found = containment.add_contained_items(
        _read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark")
    )
    return found.select("doc_id", F.explode("contained").alias("hit")).select(
        "doc_id", F.col("hit.item").alias("item_id"), F.col("hit.shared").alias("shared_shingles"),
        F.col("hit.shingles").alias("item_shingles"),
        (F.col("hit.shared") / F.col("hit.shingles")).alias("containment"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by text measures and its likeness to those of its language labelled good and not toxic."""
    good = _read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return quality_rules.apply_quality_rules(_read(spark, folder, "documents"), good, group="lang")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    counts = [
        personal_data.count_of_kind(F.col("spans"), kind).alias(f"n_{kind}")
        for kind in personal_data.KINDS[:4]
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.span_list(F.col("spans")), 256).alias("base_sha256"),
        personal_data.span_list(F.concat("spans", "more")).alias("spans"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name or reproduce."""
    return licences.find_licences(_read(spark, folder, "documents"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade: 0 toxic, 1 of poor quality, 2 good; likely good ones are kept."""
    docs = _read(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = grades.learn_grades(docs, _read(spark, folder, "labels").select("doc_id", grade.alias("grade")))
    found = docs.select("doc_id", grades.predicted_grade(model, F.col("text"), least=2).alias("found"))
    return found.select(
        "doc_id", "found.expected_grade", F.col("found.tail").alias("good_probability"),
        F.coalesce(F.col("found.tail") >= 0.5, F.lit(True)).alias("kept"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share four fifths of their four-word shingles; the first of each group is kept."""
    groups = minhash.near_duplicate_sets(_read(spark, folder, "documents"), width=4, percent=80)
    return groups.select(
        "doc_id", F.col("shingles").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return phrases.collocations(_read(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by rare shared terms."""
    return search.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
