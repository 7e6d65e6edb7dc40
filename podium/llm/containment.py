"""Finds short test items inside long documents by a size-partitioned MinHash search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from podium.llm.arrowtext import span_hashes, text_blocks
from podium.session import materialize

#: With 40 hash functions, an item that shares the least shingles asked for with a window four times
#: its size is missed once in 100,000 times.
HASHES = 40
ITEMS_AT_ONCE = 20_000
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def plain_words(text: Column) -> Column:
    """The lower-case letters and digits of a text, its words parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


class Shingles(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Shingles before each row, and all.
    offsets: np.ndarray


def shingle(data: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Runs of ``width`` words of every row; a row with fewer words is one shingle, an empty one has none."""
    gap = data == 0x20
    word = ~gap
    first = np.flatnonzero(word & np.concatenate([[True], gap[:-1]]) | _marks(offsets[:-1], word))
    last = np.concatenate([first[1:], [len(data)]])
    words = np.searchsorted(first, offsets)
    # A word ends before the space that follows it, or where its row ends.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    last = np.where(last < offsets[row + 1], last - 1, offsets[row + 1])
    counts = np.diff(words)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    upto = np.concatenate([[0], np.cumsum(shingles)])
    of = np.repeat(np.arange(len(counts)), shingles)
    begin = words[of] + np.arange(upto[-1]) - upto[of]
    starts, ends = first[begin], last[np.minimum(begin + width, words[of + 1]) - 1]
    return Shingles(span_hashes(data, starts, ends), starts, ends, upto)


def _marks(places: np.ndarray, word: np.ndarray) -> np.ndarray:
    marked = np.zeros(len(word), bool)
    marked[places[places < len(word)]] = True
    return marked & word


class ItemIndex:
    """MinHash values of test items, grouped into size classes that double."""

    def __init__(self, items: list[tuple[object, str]], width: int, least: float) -> None:
        self.width, self.least = width, least
        self.keys, self.shingles, sizes, minima = [], [], [], []
        for key, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            found = shingle(data, np.array([0, len(data)]), width)
            if not len(found.hashes):
                continue
            raw = data.tobytes()
            self.keys.append(key)
            self.shingles.append({raw[a:b] for a, b in zip(found.starts, found.ends, strict=True)})
            sizes.append(len(self.shingles[-1]))
            minima.append([(found.hashes * factor).min() for factor in _MULTIPLIERS])
        # A class holds items of over half to all of ``size`` shingles.
        self.classes = []
        classes = np.array([1 << (size - 1).bit_length() for size in sizes], np.int64)
        for size in np.unique(classes):
            members = np.flatnonzero(classes == size)
            values = np.array(minima, np.uint64)[members]
            order = np.argsort(values, 0)
            self.classes.append((int(size), members[order], np.take_along_axis(values, order, 0)))
        self.filter_bits = max(16, (4 * len(sizes)).bit_length())
        self.filters = [self._filter(values) for _, _, values in self.classes]

    def _filter(self, values: np.ndarray) -> np.ndarray:
        seen = np.zeros((HASHES, 1 << self.filter_bits), bool)
        for k in range(HASHES):
            seen[k, values[:, k] >> np.uint64(64 - self.filter_bits)] = True
        return seen

    def candidates(self, found: Shingles) -> set[tuple[int, int]]:
        """(row, item) pairs where some window of the row and the item share a MinHash value.

        Windows are three halves of the class's size long and start every half, so that each run of
        shingles as long as an item lies whole in one window.
        """
        pairs: set[tuple[int, int]] = set()
        if not len(found.hashes):
            return pairs
        layouts = []
        for size, _, _ in self.classes:
            half = max(size // 2, 1)
            blocks = -(-np.diff(found.offsets) // half)
            upto = np.concatenate([[0], np.cumsum(blocks)])
            row = np.repeat(np.arange(len(blocks)), blocks)
            layouts.append((found.offsets[row] + (np.arange(upto[-1]) - upto[row]) * half, row))
        for k, factor in enumerate(_MULTIPLIERS):
            values = found.hashes * factor
            for (starts, row), seen, (_, members, known) in zip(layouts, self.filters, self.classes, strict=True):
                least = np.minimum.reduceat(values, starts)
                window = least.copy()
                for step in (1, 2):
                    same = row[step:] == row[:-step]
                    window[:-step][same] = np.minimum(window[:-step][same], least[step:][same])
                for at in np.flatnonzero(seen[k, window >> np.uint64(64 - self.filter_bits)]):
                    a, b = (int(np.searchsorted(known[:, k], window[at], side)) for side in ("left", "right"))
                    pairs.update((int(row[at]), int(item)) for item in members[a:b, k])
        return pairs

    def search(self, column: pa.Array) -> Iterator[list[tuple[object, int, int]]]:
        """For each text, the (key, shared shingles, shingles) of items that it contains."""
        for _, data, offsets in text_blocks(column):
            found = shingle(data, offsets, self.width)
            hits: dict[int, list] = {}
            row_shingles: tuple[int, set] = (-1, set())
            for row, item in sorted(self.candidates(found)):
                if row_shingles[0] != row:
                    a, b = found.offsets[row], found.offsets[row + 1]
                    raw, base = data[offsets[row]:offsets[row + 1]].tobytes(), int(offsets[row])
                    spans = zip((found.starts[a:b] - base).tolist(), (found.ends[a:b] - base).tolist(), strict=True)
                    row_shingles = row, {raw[x:y] for x, y in spans}
                wanted = self.shingles[item]
                shared = len(wanted & row_shingles[1])
                if shared >= self.least * len(wanted):
                    hits.setdefault(row, []).append((self.keys[item], shared, len(wanted)))
            for row in range(len(offsets) - 1):
                yield hits.get(row, [])


def add_contained_items(
    docs: DataFrame, items: DataFrame, name: str = "contained", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", width: int = 5, least: float = 0.8,
) -> DataFrame:
    """``docs`` with an array column ``name`` of the items that each text contains.

    An item counts if the text holds at least the share ``least`` of its distinct shingles of
    ``width`` words, in any order and place. Entries are (item, shared, shingles). Items of fewer
    words are one shingle and match only a text of the same words; NULL and empty texts and items
    match nothing. Repeated items are reported once. A column ``name`` of ``docs`` is replaced.
    Documents are neither shuffled nor cut. Items are searched in blocks of about 20,000; after each
    block but the last the documents are written with what was found, so only one block's index is
    held at a time, however many items there are.
    """
    schema = _hits_schema(items, item_key)
    docs = docs.withColumn(name, F.array().cast(schema))
    for search, last in _searches(items, item_key, item_text, width, least):
        docs = docs.withColumn(name, F.concat(name, search(plain_words(F.col(text)))))
        if not last:
            docs = materialize(docs, "searched-documents")
    return docs


def drop_containing(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    width: int = 5, least: float = 0.8,
) -> DataFrame:
    """The rows of ``docs`` whose text contains none of the items, as ``add_contained_items`` finds them."""
    for search, last in _searches(items, item_key, item_text, width, least):
        docs = docs.where(F.size(search(plain_words(F.col(text)))) == 0)
        if not last:
            docs = materialize(docs, "searched-documents")
    return docs


def _hits_schema(items: DataFrame, item_key: str) -> str:
    return f"array<struct<item:{items.schema[item_key].dataType.simpleString()},shared:bigint,shingles:bigint>>"


def _searches(
    items: DataFrame, item_key: str, item_text: str, width: int, least: float
) -> Iterator[tuple[Callable[[Column], Column], bool]]:
    """For each block of items the function that finds them in plain texts, and whether it is the last."""
    wanted = items.select(F.col(item_key).alias("k"), plain_words(F.col(item_text)).alias("t"))
    wanted = wanted.where("t <> ''").distinct()
    blocks = -(-wanted.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("k", "t"), F.lit(blocks)) == block)
        index = ItemIndex([tuple(row) for row in part.collect()], width, least)
        yield _search(index, _hits_schema(items, item_key)), block == blocks - 1


def _search(index: ItemIndex, schema: str) -> Callable[[Column], Column]:
    kind = to_arrow_type(DataType.fromDDL(schema))
    names = ("item", "shared", "shingles")

    @F.arrow_udf(schema)
    def search(column: pa.Array) -> pa.Array:
        found = index.search(column)
        return pa.array([[dict(zip(names, hit, strict=True)) for hit in hits] for hits in found], kind)

    return search
