"""Phrase collocations: word sequences that occur together more than their parts suggest.

Every word starts one window, the longest phrase that could begin there, padded with NULL where its
piece of text ends. Only these windows are counted. One ROLLUP over the window's columns then gives
the count of every shorter phrase too, since each is the start of some window.

Most windows of a large corpus are unique, and so cost much and decide nothing. So windows end early
where a word, two neighbours or a phrase counted over all windows with the same start are too rare for
any phrase that counts. No such phrase loses an occurrence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrowtext import flat_text, text_blocks
from podium.session import materialize

LONGEST = 4
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
UNKNOWN = "und"
#: Bits of each filter of what is frequent enough, 8 MB; a prime, to spread numbers evenly. Filters may
#: let rare words pass, never the reverse. On vast corpora they pass more, which costs time alone.
FILTER_BITS = 67_108_859
#: So many most frequent words count as hot: windows that start with them are dealt out by more words.
HOT_WORDS = 64
_DEALS = 1 << 20
_BLOCK = 4 << 20

# A-Z become a-z; signs and line breaks that end a piece become full stops.
_FOLD = bytes(0x2E if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()


def _language_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes]]]:
    """(language, words) of blocks of text; the word ``.`` stands between pieces and texts."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for language in set(languages):
            mine = batch.column(1).filter(pa.array([other == language for other in languages]))
            for _, data, offsets in text_blocks(mine, _BLOCK):
                raw, ends = data.tobytes(), offsets.tolist()
                joined = b".".join(raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
                yield language.encode(), joined.translate(_FOLD).replace(b".", b" . ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, times) of every word of ``docs`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _language_texts(batches):
            found = Counter(words)
            del found[b"."]
            yield pa.record_batch([
                pa.array([language.decode()] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                pa.array(list(found.values()), pa.int64())], names=["lang", "word", "times"])

    counts = docs.mapInArrow(run, "lang string, word string, times bigint")
    return counts.groupBy("lang", "word").agg(F.sum("times").alias("times"))


def frequent_filter(counts: DataFrame, number: Column, least: int) -> np.ndarray:
    """One bit for each remainder of a ``number`` whose row has ``times`` of at least ``least``."""
    # Spark's bitmaps count places from 1.
    place = number % FILTER_BITS + 1
    bits = counts.where(F.col("times") >= least).select(place.alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    whole = np.zeros((FILTER_BITS // 32768 + 1) * 4096, np.uint8)
    for part, found in bits.collect():
        whole[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return whole


def _passes(frequent: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers % FILTER_BITS
    return (frequent[place >> 3] >> (place & 7) & 1).astype(bool)


class _Words(NamedTuple):
    """The frequent words of a block: each one's text and 32-bit number, and their places in order.

    Word 0 stands for all rare words and ends of pieces.
    """

    texts: list[bytes]
    numbers: np.ndarray
    order: np.ndarray

    def pairs(self) -> np.ndarray:
        """A number for each word and the one after it, 0 unless both are frequent."""
        number = self.numbers[self.order]
        pair = np.where((self.order[:-1] > 0) & (self.order[1:] > 0), (number[:-1] >> 1 << 32) + number[1:], 0)
        return np.append(pair, 0)


def _frequent_words(language: bytes, words: list[bytes], frequent: np.ndarray) -> _Words:
    distinct = list(set(words) - {b"."})
    start = zlib.crc32(language + b" ")
    numbers = np.fromiter((zlib.crc32(word, start) for word in distinct), np.int64, len(distinct))
    known = np.flatnonzero(_passes(frequent, numbers)).tolist()
    codes = dict.fromkeys(distinct, 0) | {distinct[i]: k for k, i in enumerate(known, 1)} | {b".": 0}
    order = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    return _Words([b"", *(distinct[i] for i in known)], np.append(0, numbers[known]), order)


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(pair, times) of neighbouring frequent words, each pair as a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _language_texts(batches):
            pairs, times = np.unique(_frequent_words(language, words, frequent).pairs(), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(times, pa.int64())], names=["pair", "times"])

    return docs.mapInArrow(run, "pair bigint, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))


def count_windows(docs: DataFrame, frequent: np.ndarray, together: np.ndarray, hot: set[bytes]) -> DataFrame:
    """The longest window from each frequent word, equal ones of a block together.

    Columns are ``head`` (the first two words and the language), ``w3``, ``w4`` and ``times``. ``deal``
    depends on the first ``depth`` words alone: two, or one more than the hot ones that a window starts
    with. So no value of ``deal`` grows with a single frequent phrase.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _language_texts(batches):
            yield _block_windows(language, _frequent_words(language, words, frequent), together, hot)

    return docs.mapInArrow(run, "deal int, depth int, head string, w3 string, w4 string, times bigint")


def _block_windows(language: bytes, words: _Words, together: np.ndarray, hot: set[bytes]) -> pa.RecordBatch:
    count = len(words.order)
    code = np.append(words.order, np.zeros(LONGEST, np.int64)).astype(np.uint64)
    pairs = words.pairs()
    joined = np.append((pairs > 0) & _passes(together, pairs), np.zeros(LONGEST, bool))
    window = [code[:count]]
    for k in range(1, LONGEST):
        goes_on = (window[-1] > 0) & joined[k - 1:k - 1 + count]
        window.append(np.where(goes_on, code[k:k + count], 0).astype(np.uint64))
    window = [part[window[0] > 0] for part in window]
    # Two words fit one number, so the windows are told apart by the ranks of their halves.
    halves = [np.unique(window[k] << np.uint64(32) | window[k + 1], return_inverse=True)[1].astype(np.uint64) for k in (0, 2)]
    _, first, times = np.unique(halves[0] << np.uint64(32) | halves[1], return_index=True, return_counts=True)
    window = [part[first].astype(np.int64) for part in window]

    is_hot = np.array([text in hot for text in words.texts])
    led = np.cumprod([is_hot[part] for part in window[:3]], 0).sum(0)
    depth = np.maximum(led + 1, 2)
    deal = np.zeros(len(first), np.int64)
    for k, part in enumerate(window):
        deal = np.where(k < depth, deal * 1_000_003 + words.numbers[part], deal) % 2_147_483_647
    text = pa.array(words.texts, pa.binary()).cast(pa.string())
    head = pc.binary_join_element_wise(text.take(pa.array(window[0])), text.take(pa.array(window[1])), language.decode(), " ")
    text = pa.array([None, *words.texts[1:]], pa.binary()).cast(pa.string())
    return pa.record_batch([
        pa.array(deal % _DEALS, pa.int32()), pa.array(depth, pa.int32()), head, text.take(pa.array(window[2])),
        text.take(pa.array(window[3])), pa.array(times, pa.int64())], names=["deal", "depth", "head", "w3", "w4", "times"])


def shorten_windows(windows: DataFrame, least: int) -> DataFrame:
    """(lang, w1 ... w4, times) of windows cut where their first two or three words are too rare together.

    Windows with the same first ``depth`` words meet in one task, so their phrases of that length and
    more are counted in full there. Shorter ones start with hot words and are left to the ROLLUP.
    """
    counted = windows.repartition("deal").withColumn(
        "f3", F.sum("times").over(Window.partitionBy("deal", "depth", "head", "w3"))
    ).withColumn("f2", F.sum("times").over(Window.partitionBy("deal", "depth", "head")))
    two = (F.col("depth") > 2) | (F.col("f2") >= least)
    three = two & ((F.col("depth") > 3) | (F.col("f3") >= least))
    part = F.split("head", " ", 3)
    short = counted.select(
        F.when(two, F.col("head")).otherwise(F.concat_ws("  ", F.substring_index("head", " ", 1), part[2])).alias("head"),
        F.when(three, F.col("w3")).alias("w3"), F.when(three, F.col("w4")).alias("w4"), "times")
    return short.groupBy("head", "w3", "w4").agg(F.sum("times").alias("times")).select(
        part[2].alias("lang"), part[0].alias("w1"), F.nullif(part[1], F.lit("")).alias("w2"), "w3", "w4", "times")


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """(lang, words ARRAY, times) of every phrase of up to four words with at least ``least`` occurrences."""
    prefixes = windows.rollup("lang", *WORDS).agg(F.sum("times").alias("times"), F.grouping_id().alias("level"))
    # The level has a bit for every column summed away; a padded column is no longer phrase.
    length = F.when(F.col("level") == 0, 4).when(F.col("level") == 1, 3).when(F.col("level") == 3, 2).when(F.col("level") == 7, 1)
    found = prefixes.where(F.col("times") >= least).select("lang", "times", F.array(*WORDS).alias("w"), length.alias("n"))
    return found.where("n is not null and w[n - 1] is not null").select("lang", F.slice("w", 1, F.col("n")).alias("words"), "times")


def collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", least: int = 30, most: int = 2000, covered: int = 80,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` phrases that stick together best.

    Phrases have two to four words, occur a >= ``least`` times within pieces of text between
    ``.,;:!?`` and line breaks, and are rated at their weakest cut, the earliest of equal ones: l and r
    count the parts before and after it, and the score is 2,000,000 * a / (l + r), rounded down. A
    phrase is left out if some longer one holds it and has at least ``covered`` in 100 of its
    occurrences. n counts the language's words. A-Z are lower-cased; a NULL language is ``und``; NULL
    and empty texts have no words. Repeated rows count each time; other columns are not read.
    """
    source = docs.select(F.coalesce(F.col(language), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = materialize(count_words(source), "word-counts")
    hot = {row[0].encode() for row in words.groupBy("word").agg(F.sum("times").alias("n")).orderBy(F.desc("n"), "word").limit(HOT_WORDS).collect()}
    frequent = frequent_filter(words, F.crc32(F.concat_ws(" ", "lang", "word")), least)
    together = frequent_filter(count_pairs(source, frequent), F.col("pair"), least)
    windows = shorten_windows(count_windows(source, frequent, together, hot), least)
    phrases = materialize(phrase_counts(windows, least), "phrase-counts")
    rated = materialize(_rate(phrases, least), "rated-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = _uncovered(rated, covered).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _rate(phrases: DataFrame, least: int) -> DataFrame:
    cuts = phrases.where(F.size("words") > 1).select(
        "lang", "words", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({
        "before": F.slice("words", F.lit(1), F.col("cut")),
        "after": F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))})
    parts = {side: phrases.select("lang", F.col("words").alias(side), F.col("times").alias(name))
             for side, name in (("before", "l"), ("after", "r"))}
    rated = cuts.join(parts["before"], ["lang", "before"]).join(parts["after"], ["lang", "after"])
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    weakest = rated.select("lang", "words", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("c"))
    return weakest.groupBy("lang", "words", "a").agg(F.min("c").alias("c")).select(
        "lang", "words", F.array_join("words", " ").alias("phrase"), "a", "c.l", "c.r", "c.score")


def _uncovered(rated: DataFrame, covered: int) -> DataFrame:
    """Phrases of which no longer one holds ``covered`` in 100 occurrences or more."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longer = rated.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer"))
    most = longer.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    held = F.expr(f"cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * {covered}")
    return rated.join(most, ["lang", "words"], "left").where(~F.coalesce(held, F.lit(False))).drop("longer")
