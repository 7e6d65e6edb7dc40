"""Language identification with error-correcting output codes over character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.arrowtext import text_blocks

BUCKETS = 1 << 13
UNDETERMINED = "und"
#: Neighbouring n-grams repeat each other's evidence; more than this many add nothing.
ENOUGH_GRAMS = 60


def codewords(languages: int, tries: int = 200) -> np.ndarray:
    """One row of +1 and -1 for each language; rows differ in as many places as can be had.

    Up to seven languages get every split into two groups once. More get random splits, ten for
    each doubling, from the best of ``tries`` seeded draws.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    length = int(np.ceil(10 * np.log2(languages)))
    rng = np.random.default_rng(5)

    def draw() -> tuple[int, np.ndarray]:
        code = rng.choice([-1, 1], (languages, length))
        agree = code @ code.T - 2 * length * np.eye(languages, dtype=int)
        return int(agree.max()), code

    return min((draw() for _ in range(tries)), key=lambda pair: pair[0])[1]


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte grams around each letter of lower-case texts, and how many each text has.

    Bytes that are no ASCII letter nor part of a longer character count as blanks.
    """
    letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    plain = np.where(letter, data, 0x20).astype(np.uint32)
    before, after = np.roll(plain, 1), np.roll(plain, -1)
    filled = np.diff(offsets) > 0
    before[offsets[:-1][filled]] = 0x20
    after[offsets[1:][filled] - 1] = 0x20
    grams = ((before << 16) | (plain << 8) | after)[letter]
    upto = np.concatenate([[0], np.cumsum(letter)])[offsets]
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - 13), np.diff(upto)


class LanguageModel:
    """Binary classifiers, one for each bit of the languages' codewords."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        """``counts`` holds each language's n-grams by bucket."""
        self.languages = languages
        self.code = codewords(len(languages))
        # Every language counts the same, however many documents it has.
        share = (counts + 0.05) / (counts + 0.05).sum(1, keepdims=True)
        ones, zeros = ((self.code == side).astype(float) for side in (1, -1))
        in_ones = ones.T @ share / np.maximum(ones.sum(0), 1)[:, None]
        in_zeros = zeros.T @ share / np.maximum(zeros.sum(0), 1)[:, None]
        ratio = np.log(in_ones / in_zeros)
        self.weights = np.ascontiguousarray(ratio.T, np.float32)
        # Bits whose two groups are far apart count for more when a codeword is chosen.
        apart = ((in_ones - in_zeros) * ratio).sum(1)
        self.trust = apart / apart.mean() if len(apart) else apart

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the chosen language's number, its probability and its lead over the next."""
        grams, sizes = gram_buckets(data, offsets)
        margins = np.zeros((len(sizes), self.code.shape[1]))
        some = np.flatnonzero(sizes)
        if some.size and margins.shape[1]:
            starts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
            sums = np.add.reduceat(self.weights[grams], starts, 0, np.float64)
            margins[some] = sums / np.maximum(sizes[some] / ENOUGH_GRAMS, 1)[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.code) @ self.trust
        order = np.sort(losses, 1)
        lead = order[:, 1] - order[:, 0] if losses.shape[1] > 1 else np.full(len(sizes), np.inf)
        probability = 1 / np.exp(order[:, :1] - losses).sum(1)
        return losses.argmin(1), probability, lead


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Learns from every row with a text and a language; None if there is none.

    Tasks count n-grams by language, and only the counts, at most 8,192 for each language and
    task, are shuffled; the model has as many numbers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for first, data, offsets in text_blocks(batch.column(1)):
                grams, sizes = gram_buckets(data, offsets)
                own, number = np.unique(names[first:first + len(sizes)].astype(str), return_inverse=True)
                cells = np.repeat(number, sizes) * BUCKETS + grams
                found = np.bincount(cells, minlength=len(own) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(own.tolist(), found, strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.record_batch(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                names=["language", "bucket", "grams"],
            )

    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counted = (
        rows.select(F.col(language).cast("string"), F.lower(text))
        .mapInArrow(count, "language string, bucket bigint, grams bigint")
        .groupBy("language", "bucket").agg(F.sum("grams").alias("grams"))
        .toPandas()
    )
    if counted.empty:
        return None
    languages = sorted(counted.language.unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, counted.language), counted.bucket] = counted.grams
    return LanguageModel(languages, counts)


def predicted_language(model: LanguageModel | None, text: Column, least_lead: float = 1.0) -> Column:
    """A struct (language, score, ambiguous) for each text.

    ``score`` is the language's probability; ``ambiguous`` marks texts whose two best codewords
    lie within ``least_lead`` of each other in loss. Texts without a letter, and all texts if
    nothing was learned, are 'und' with score 0 and ambiguous.
    """
    kind = "struct<language:string,score:double,ambiguous:boolean>"
    unknown = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")
    )
    if model is None:
        return unknown
    known = F.arrow_udf(_predictor(model, least_lead), kind)(F.lower(text))
    return F.when(text.rlike(r"\p{L}"), known).otherwise(unknown)


def _predictor(model: LanguageModel, least_lead: float) -> Callable[[pa.Array], pa.Array]:
    def predict(column: pa.Array) -> pa.Array:
        parts = [model.predict(data, offsets) for _, data, offsets in text_blocks(column)]
        best, score, lead = (np.concatenate([p[i] for p in parts] or [np.zeros(0, int)]) for i in range(3))
        return pa.StructArray.from_arrays(
            [pa.array(model.languages).take(pa.array(best, pa.int64())), pa.array(score, pa.float64()),
             pa.array(lead < least_lead)],
            names=["language", "score", "ambiguous"],
        )

    # Arrow UDFs find their kind by these hints.
    predict.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return predict
