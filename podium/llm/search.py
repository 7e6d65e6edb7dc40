"""Ranked lexical search: the best documents for each query text, found through hashed max-sketches.

A term's impact in a document grows with its count and shrinks with the document's length. Each
document folds the impacts of its terms into a short row of maxima, one for every hash value. A
query's weights times those maxima are never below the document's score, so a whole batch of queries
is bounded by one matrix product. Documents are then scored exactly in order of falling bounds, until
the next bound cannot reach the query's best scores so far.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrowtext import text_blocks
from podium.session import new_work_folder

#: Maxima per document.
WIDTH = 4096
#: Documents bounded at once, fewer if they hold many terms; with WIDTH it sets the memory of one matrix.
TOGETHER = 256
TERMS_TOGETHER = 1_000_000
#: Characters of query texts that travel to the tasks at once.
QUERY_CHARS = 4_000_000

# Terms are runs of ASCII letters and digits and of all other letters and signs outside ASCII.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


def impacts(counts: np.ndarray, damping: int) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, bytes]]:
    """Every text with its batch and row; the text is the last column."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
            raw, ends = data.tobytes(), offsets.tolist()
            for row in range(len(ends) - 1):
                yield batch, first + row, raw[ends[row]:ends[row + 1]]


def corpus_counts(docs: DataFrame, text: str, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms of all documents, and the documents holding each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, total, holding = 0, 0, Counter()
        for _, _, text in _texts(batches):
            found = terms(text)
            filled, total = filled + bool(found), total + len(found)
            holding.update(wanted.intersection(found))
        yield pa.record_batch(
            [pa.array([None, b"", *holding], pa.binary()), pa.array([filled, total, *holding.values()], pa.int64())],
            names=["term", "n"])

    sums = docs.select(text).mapInArrow(run, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {None if row.term is None else bytes(row.term): row.n for row in sums.collect()}
    return found.pop(None, 0), found.pop(b"", 0), found


class Queries:
    """A batch of queries: the weight of each term, and the best scores found for each."""

    def __init__(self, texts: list[set[bytes]], documents: int, total: int, holding: dict[bytes, int], most: int):
        self.documents, self.total, self.most = documents, total, most
        self.weights = [
            [(t, math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))) for t in found if t in holding]
            for found in texts
        ]
        self.matrix = np.zeros((WIDTH, len(texts)), np.float32)
        for q, weighted in enumerate(self.weights):
            for term, weight in weighted:
                self.matrix[zlib.crc32(term) % WIDTH, q] += weight

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, int]]:
        """(query, key, score) of the best documents of these batches, up to ``most`` of each query."""
        best: list[list[tuple[int, object]]] = [[] for _ in self.weights]
        least = np.ones(len(best), np.int64)
        sketches, documents, held = np.zeros((TOGETHER, WIDTH), np.float32), [], 0
        for batch, row, text in _texts(batches):
            if not (found := Counter(terms(text))):
                continue
            counts = np.fromiter(found.values(), np.int64, len(found))
            damping = 10 + 90 * int(counts.sum()) * self.documents // self.total
            values = impacts(counts, damping)
            places = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % WIDTH
            np.maximum.at(sketches[len(documents)], places, values.astype(np.float32))
            documents.append((batch.column(0)[row].as_py(), dict(zip(found, values.tolist(), strict=True))))
            held += len(found)
            if len(documents) == TOGETHER or held > TERMS_TOGETHER:
                self._rescore(sketches, documents, best, least)
                sketches[:], documents, held = 0, [], 0
        self._rescore(sketches, documents, best, least)
        return ((q, key, score) for q, hits in enumerate(best) for score, key in hits)

    def _rescore(self, sketches: np.ndarray, documents: list, best: list, least: np.ndarray) -> None:
        # Single precision errs by less than a thousandth here.
        bounds = sketches[:len(documents)] @ self.matrix * np.float32(1.001)
        for q in np.flatnonzero((bounds >= least).any(0)).tolist():
            column = bounds[:, q]
            near = np.flatnonzero(column >= least[q])
            hits = best[q]
            for d in near[np.argsort(-column[near])].tolist():
                if column[d] < least[q]:
                    break
                key, values = documents[d]
                score = sum(weight * values[term] for term, weight in self.weights[q] if term in values)
                if score < least[q]:
                    continue
                hits.append((score, key))
                if len(hits) >= self.most:
                    hits.sort(key=lambda hit: (-hit[0], (hit[1] is None,) if hit[1] is None else (False, hit[1])))
                    del hits[self.most:]
                    least[q] = hits[-1][0]


def rank_documents(
    docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text", most: int = 10,
) -> DataFrame:
    """(query_key, rank INT, key, score BIGINT): the ``most`` best documents for each query.

    A document's score sums, over the distinct terms it shares with the query, the term's rarity
    times its impact. Only scores above 0 count; equal scores go by ascending key, NULL keys last.
    NULL texts and those without a term match nothing. Query rows under one key are one query with
    the terms of them all; repeated documents each take a place. Other columns are not read. Queries
    are searched in blocks of about four million characters, so what travels to the tasks is bounded;
    documents are not shuffled. The result is written to the shared folder.
    """
    spark = docs.sparkSession
    total = queries.agg(F.sum(F.length(query_text))).first()[0] or 0
    blocks = total // QUERY_CHARS + 1
    kinds = f"`{query_key}` {queries.schema[query_key].dataType.simpleString()}", f"`{key}` {docs.schema[key].dataType.simpleString()}"
    folder = new_work_folder(spark, "ranked-documents")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64(query_key), F.lit(blocks)) == block).select(query_key, query_text)
        ranked = _rank_block(docs.select(key, text), part.toArrow(), f"{kinds[0]}, {kinds[1]}, score bigint", most)
        order = Window.partitionBy(query_key).orderBy(F.col("score").desc(), F.col(key).asc_nulls_last())
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        ranked.select(query_key, "rank", key, "score").write.mode("append").parquet(folder)
    return spark.read.schema(f"{kinds[0]}, rank int, {kinds[1]}, score bigint").parquet(folder)


def _rank_block(docs: DataFrame, queries: pa.Table, schema: str, most: int) -> DataFrame:
    wanted: dict[object, set[bytes]] = {}
    for name, text in zip(queries.column(0).to_pylist(), queries.column(1).to_pylist(), strict=True):
        wanted.setdefault(name, set()).update(terms((text or "").encode()))
    documents, total, holding = corpus_counts(docs, docs.columns[1], set().union(*wanted.values()))
    names, kind, fields = list(wanted), queries.schema.field(0).type, [queries.schema.names[0], docs.columns[0], "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (first := next(batches, None)):
            return
        found = Queries(list(wanted.values()), documents, total, holding, most)
        hits = list(found.search(_chain(first, batches)))
        yield pa.record_batch([
            pa.array([names[q] for q, _, _ in hits], kind), pa.array([k for _, k, _ in hits], first.column(0).type),
            pa.array([s for _, _, s in hits], pa.int64())], names=fields)

    return docs.mapInArrow(run, schema)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
