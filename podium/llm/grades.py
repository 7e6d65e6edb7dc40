"""Expected grades of texts by cumulative-link regression on graded ratings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.arrowtext import span_hashes, text_blocks
from podium.llm.pieces import piece_starts

BUCKETS = 1 << 18
#: The last buckets hold features of the whole text: its length and how much of it is new.
_TEXT_FEATURES = 64


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each text, every one once, and how many each text has.

    Features are the hashed words and runs of signs, the text's length on a scale of doublings, and
    the share of its words that are different, in sixteenths.
    """
    rows = len(offsets) - 1
    if not len(data):
        return np.repeat(BUCKETS - _TEXT_FEATURES, rows), np.ones(rows, np.int64)
    starts = piece_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    starts = np.minimum(starts + (data[starts] == 0x20), ends)
    row = np.searchsorted(offsets, ends - 1, "right") - 1
    hashed = (span_hashes(data, starts, ends) % np.uint64(BUCKETS - _TEXT_FEATURES)).astype(np.int64)
    pieces = np.bincount(row, minlength=rows)
    cells = np.unique(row * BUCKETS + hashed)
    different = np.bincount(cells // BUCKETS, minlength=rows)
    length = np.minimum(np.log2(pieces + 1).astype(np.int64), 31)
    fresh = 32 + np.where(pieces > 0, 16 * different // np.maximum(pieces, 1), 17)
    whole = BUCKETS - _TEXT_FEATURES + np.concatenate([length, fresh])
    cells = np.sort(np.concatenate([cells, np.tile(np.arange(rows) * BUCKETS, 2) + whole]))
    return cells % BUCKETS, np.bincount(cells // BUCKETS, minlength=rows)


class GradeModel:
    """P(grade > k) = logistic(score - threshold k), one score for each text and rising thresholds."""

    def __init__(self, grades: int) -> None:
        self.weights = np.zeros(BUCKETS)
        self.first = -1.0
        self.gaps = np.zeros(max(grades - 2, 0))

    @property
    def thresholds(self) -> np.ndarray:
        return self.first + np.concatenate([[0.0], np.cumsum(np.exp(self.gaps))])

    def tails(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each text the probabilities of a grade above 0, above 1 and so on."""
        scores = np.add.reduceat(self.weights[features], np.concatenate([[0], np.cumsum(sizes)[:-1]]))
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))

    def fit(
        self, texts: list[np.ndarray], grades: np.ndarray, least_rounds: int = 12, batch: int = 128,
        rate: float = 0.1, decay: float = 1e-4,
    ) -> None:
        """Adaptive gradient steps on the log likelihood, in a fixed random order.

        Small samples are gone through more often, so that each gets some 500 steps at least.
        """
        rounds = max(least_rounds, 500 * batch // len(texts))
        rng = np.random.default_rng(3)
        seen, seen_first, seen_gaps = np.full(BUCKETS, 1e-6), 1e-6, np.full(len(self.gaps), 1e-6)
        for _ in range(rounds):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), batch):
                some = order[k:k + batch]
                features = np.concatenate([texts[i] for i in some])
                sizes = np.array([len(texts[i]) for i in some])
                tails = self.tails(features, sizes)
                above = np.hstack([np.ones((len(some), 1)), tails, np.zeros((len(some), 1))])
                own = grades[some]
                high, low = above[np.arange(len(some)), own], above[np.arange(len(some)), own + 1]
                chance = np.maximum(high - low, 1e-9)
                # The slope of log(high - low) in the score, and in each of the two thresholds.
                up, down = high * (1 - high) / chance, low * (1 - low) / chance
                by_threshold = np.zeros((len(some), above.shape[1]))
                by_threshold[np.arange(len(some)), own] -= up
                by_threshold[np.arange(len(some)), own + 1] += down
                cuts = by_threshold[:, 1:-1].sum(0)
                slope = np.bincount(features, np.repeat(up - down, sizes), BUCKETS)
                slope -= decay * len(some) * self.weights * (slope != 0)
                seen += slope**2
                self.weights += rate * slope / np.sqrt(seen)
                seen_first += cuts.sum() ** 2
                self.first += rate * cuts.sum() / np.sqrt(seen_first)
                if len(self.gaps):
                    bend = np.cumsum(cuts[::-1])[::-1][1:] * np.exp(self.gaps)
                    seen_gaps += bend**2
                    self.gaps += rate * bend / np.sqrt(seen_gaps)


def learn_grades(
    docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
    most: int = 20_000,
) -> GradeModel | None:
    """Learns from at most ``most`` rated documents, those whose keys have the smallest hashes.

    Grades are 0, 1, 2 and so on. None if no rated document has a text. Ratings with a NULL are
    ignored; of several ratings of one document the lowest counts. The sample is put in order before
    training, so the model depends on what the tables hold, not on how their rows are dealt.
    """
    chosen = ratings.select(key, F.col(grade).cast("int").alias("grade")).dropna()
    chosen = chosen.groupBy(key).agg(F.min("grade").alias("grade")).orderBy(F.xxhash64(key), key).limit(most)
    rated = docs.select(key, F.lower(text).alias("text")).dropna().join(F.broadcast(chosen), key)

    def features(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                found, sizes = text_features(data, offsets)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(found, pa.int32()))
                yield pa.record_batch([lists, batch.column(1).slice(first, len(sizes))], names=["features", "grade"])

    sample = rated.select("text", "grade").mapInArrow(features, "features array<int>, grade int").toArrow()
    if not sample.num_rows:
        return None
    rated_texts = sorted(
        zip(sample.column("grade").to_pylist(), (np.asarray(x.values) for x in sample.column("features").combine_chunks()), strict=True),
        key=lambda row: (row[0], row[1].tobytes()))
    texts, grades = [text for _, text in rated_texts], np.array([grade for grade, _ in rated_texts])
    model = GradeModel(max(int(grades.max()) + 1, 2))
    model.fit(texts, grades)
    return model


def predicted_grade(model: GradeModel | None, text: Column, least: int) -> Column:
    """A struct (expected_grade, tail): the mean grade and the chance of grade ``least`` or better.

    NULL texts count as empty. Both are NULL if nothing was learned.
    """
    kind = "struct<expected_grade:double,tail:double>"
    if model is None:
        return F.lit(None).cast(kind)
    return F.arrow_udf(_grader(model, least), kind)(F.lower(text))


def _grader(model: GradeModel, least: int) -> Callable[[pa.Array], pa.Array]:
    def grade(column: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(model.thresholds)))]
        parts += [model.tails(*text_features(data, offsets)) for _, data, offsets in text_blocks(column)]
        tails = np.concatenate(parts)
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(1)), pa.array(tails[:, least - 1])], names=["expected_grade", "tail"])

    grade.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return grade
