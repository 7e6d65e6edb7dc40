"""The corpus pipeline stage by stage, on texts made up for the test."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

rng = random.Random(5)
WORDS = {
    "aa": [a + b for a in ["sto", "riv", "map", "clo", "emb", "fro"] for b in ["ne", "er", "le", "ud", "st", "ing"]],
    "bb": [a + b for a in ["wrz", "pst", "chrz", "szcz", "krz", "trz"] for b in ["ask", "yk", "an", "ek", "ow", "ych"]],
}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _contained int, component string, spans int, k string"


def prose(n, lang="aa"):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


ITEM = prose(30)
TEXTS = [(i, prose(80, lang), lang) for i in range(1, 121) for lang in [rng.choice(["aa", "bb"])]]
ODD = [(900, None, None), (901, "", None), (902, "12 34 !?", "aa")]
COPIES = [(910, TEXTS[0][1], TEXTS[0][2]), (911, TEXTS[0][1].upper(), TEXTS[0][2])]
HOLDS_ITEM = (920, f"{prose(200)} {ITEM} {prose(200)}", "aa")
PERSONAL = [(930, f"{prose(60)} jo@example.org {prose(20)}", "aa")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = TEXTS + TEXTS[5:6] + ODD + COPIES + [HOLDS_ITEM] + PERSONAL + [(None, prose(80), "aa")]
    table = [(key, text, lang, None, len(text or ""), 7, "x", 7, "x") for key, text, lang in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{path}/documents.parquet")
    items = [("i1", ITEM), ("i1", ITEM), ("i2", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def keys(rows):
    return sorted(r.doc_id or 0 for r in rows)


def test_every_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = keys(docs.collect())
    for stage, dropped in [
        (corpus_pipeline.keep_known_languages, {900, 901, 902}), (corpus_pipeline.keep_one_of_near_copies, {910, 911}),
        (corpus_pipeline.drop_benchmark_items, {920}), (corpus_pipeline.mask_personal_data, set()),
    ]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema or kept.columns == docs.columns
        left = [key for key in left if key not in dropped]
        assert keys(kept.collect()) == left, stage.__name__
        docs = kept
    masked = docs.where("doc_id = 930").first()
    assert "<email>" in masked.text and "@" not in masked.text and masked.n_chars == len(masked.text)
    assert {(r._contained, r.component, r.spans, r.k) for r in docs.collect()} == {(7, "x", 7, "x")}


def test_pieces_of_the_whole_run_cover_each_document_once(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    whole = found.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"), F.count_if(F.col("start") == 0).alias("rows"))
    rows = whole.collect()
    assert {r.doc_id for r in rows} == {key for key, *_ in TEXTS + PERSONAL} | {None}
    assert all(r.n == r.tokens * r.rows for r in rows)
    assert {r.doc_id for r in rows if r.rows > 1} == {TEXTS[5][0]}


def test_no_documents_give_no_pieces(spark, folder, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
