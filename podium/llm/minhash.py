"""Near-duplicate groups by SuperMinHash signatures, with every link confirmed on full shingle sets.

SuperMinHash gives each element of a set a random order of all places of the signature, and the value
``step + random`` at the place it takes in that step; a place keeps the least value of all elements.
Two sets agree in a place with a chance equal to their similarity, and less by luck than with
independent hash functions. Once every place holds a value below the next step, no later step can
change the signature, so large sets need only a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrowtext import text_blocks
from podium.operators.components import connected_components
from podium.session import materialize

#: Documents meet if all values of a band are equal. A pair of similarity 0.8 misses all 40 bands of
#: five values once in eight million times.
BANDS, BAND_VALUES = 40, 5
SIZE = BANDS * BAND_VALUES
#: Few enough for their orders of places to stay in a processor's cache.
_ELEMENTS_AT_ONCE = 1 << 14
#: Classes in which shared shingles are counted before texts are compared.
CLASSES = 32
_STEPS = np.arange(1, SIZE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets; ``owner``, ascending, names the set of each element's hash.

    A set without elements has infinite values.
    """
    best = np.full((count, SIZE), np.inf)
    places = np.arange(SIZE, dtype=np.uint8)
    for start in range(0, len(hashes), _ELEMENTS_AT_ONCE):
        seeds, sets = hashes[start:start + _ELEMENTS_AT_ONCE], owner[start:start + _ELEMENTS_AT_ONCE]
        own, sets = best[sets[0]:sets[-1] + 1], sets - sets[0]
        order = np.tile(places, (len(seeds), 1))
        element = np.arange(len(seeds))
        for step in range(SIZE):
            drawn = _mix(seeds[element] + _STEPS[step])
            take = step + ((drawn >> np.uint64(40)) % np.uint64(SIZE - step)).astype(np.int64)
            place = order[element, take]
            order[element, take] = order[element, step]
            fraction = (drawn & np.uint64((1 << 40) - 1)).astype(np.float64) / (1 << 40)
            np.minimum.at(own.reshape(-1), sets[element] * SIZE + place, step + fraction)
            element = element[(own.max(1) >= step + 1)[sets[element]]]
            if not element.size:
                break
    return best


def band_keys(signature: np.ndarray, values: int = BAND_VALUES) -> np.ndarray:
    """One 64-bit key per band of ``values`` neighbouring places, different for every band."""
    parts = signature.view(np.uint64).reshape(len(signature), -1, values)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(values):
        keys = _mix((keys + _STEPS[0]) ^ parts[:, :, k])
    return keys


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Distinct runs of ``width`` words, A-Z lower-cased; fewer words make one run, none make none."""
    words = text.lower().split()
    if len(words) <= width:
        return {b" ".join(words)} if words else set()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:len(words) - width].tolist()]
    return {joined[a:b] for a, b in zip(starts, (ends[width - 1:] - 1).tolist(), strict=True)}


def add_bands(docs: DataFrame, text: str, width: int) -> DataFrame:
    """The first column of ``docs`` with ``digest``, ``shingles`` (their number) and ``bands``."""
    key = docs.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                raw, ends = data.tobytes(), offsets.tolist()
                hashes, sizes = [np.zeros(0, np.uint64)], []
                for a, b in zip(ends[:-1], ends[1:], strict=True):
                    found = shingle_set(raw[a:b], width)
                    sizes.append(len(found))
                    hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                keys = band_keys(signatures(np.concatenate(hashes), owner, len(sizes))).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, keys.ravel())
                yield pa.record_batch([
                    batch.column(0).slice(first, len(sizes)), batch.column(1).slice(first, len(sizes)),
                    pa.array(sizes, pa.int64()), bands], names=[key, "digest", "shingles", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "digest", text).mapInArrow(
        run, f"`{key}` {kind}, digest binary, shingles bigint, bands array<bigint>")


def confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough. ``texts`` has (node, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[object, set[bytes]] = (None, set())
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                if last[0] != b:
                    last = b, shingle_set(text_b.encode(), width)
                found = shingle_set(text_a.encode(), width)
                shared = len(found & last[1])
                keep.append(100 * shared >= percent * (len(found) + len(last[1]) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a bigint, b bigint")


def near_duplicate_sets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
) -> DataFrame:
    """(key, shingles BIGINT, component): rows linked by chains of texts with similar shingle sets.

    Two texts are linked if they share at least ``percent`` in 100 of all their distinct shingles of
    ``width`` words. ``component`` is the smallest key that can be reached, the row's own included.
    NULL texts and those without a word are linked with nothing. Rows with a NULL key are kept and
    count in no component's smallest key, which is NULL only if all its keys are. Repeated rows stay.
    Other columns are not read.

    Equal texts are one node. Nodes that share a band are first held against the least nodes of their
    bands. Where a band then still holds nodes of several components, those that also share a rare
    shingle are compared. So large groups of copies need no comparison of all pairs, and no link
    between components is missed.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    source = source.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = materialize(add_bands(source.select("key", "digest", "text"), "text", width), "signatures")
    nodes = materialize(
        rows.where("shingles > 0").groupBy("digest").agg(
            F.min("key").alias("least"), F.any_value("shingles").alias("shingles"), F.any_value("bands").alias("bands"),
        ).withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    shared = _shared_bands(nodes)
    touched = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("digest", "node")
    texts = materialize(
        source.select("digest", "text").join(touched, "digest").groupBy("node").agg(F.any_value("text").alias("text")),
        "compared-texts")

    def fits(a: str, b: str) -> str:
        return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"

    first = shared.where(f"node <> leader and {fits('shingles', 'leader_shingles')}")
    pairs = materialize(first.groupBy("node").agg(F.min("leader").alias("b")).select(F.col("node").alias("a"), "b"), "pairs")
    links = materialize(confirmed_links(pairs, texts, width, percent), "links")

    for leaders in (True, False):
        found = connected_components(links, "a", "b")
        placed = materialize(
            shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
        if leaders:
            lead = placed.where("node = leader").select("band", F.col("component").alias("lead"))
            apart = placed.join(lead, "band").where(f"component <> lead and {fits('shingles', 'leader_shingles')}")
            more = apart.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
        else:
            mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
            left = placed.join(mixed, "band", "left_semi").select("node", "shingles", "component").distinct()
            more = _rare_shingle_pairs(left, texts, width, percent).distinct()
        more = materialize(more.join(pairs, ["a", "b"], "left_anti"), "pairs")
        pairs, links = pairs.union(more), links.union(materialize(confirmed_links(more, texts, width, percent), "links"))

    found = connected_components(links, "a", "b")
    members = nodes.join(found, "node").select("digest", "least", "component")
    named = members.groupBy("component").agg(F.min("least").alias("name"))
    moved = members.join(named, "component").select("digest", "name")
    alone = nodes.join(found, "node", "left_anti").select("digest", F.col("least").alias("name"))
    groups = materialize(moved.union(alone), "groups")
    return rows.select("key", "digest", "shingles").join(groups, "digest", "left").select(
        F.col("key").alias(key), "shingles",
        F.when(F.col("shingles") > 0, F.col("name")).otherwise(F.col("key")).alias("component"))


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """(band, node, shingles, leader, leader_shingles) for bands that several nodes share.

    The leader is the least node of the band.
    """
    bands = nodes.select("node", "shingles", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min(F.struct("node", "shingles")).alias("leader"), F.count("*").alias("n"))
    leaders = leaders.where("n > 1").select(
        "band", F.col("leader.node").alias("leader"), F.col("leader.shingles").alias("leader_shingles"))
    return materialize(bands.join(leaders, "band"), "shared-bands")


def _rare_shingle_pairs(nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): nodes of different components that may still be similar enough.

    Shingles are put in one order for all nodes, the rarest first. All that two nodes share lies behind
    the first one they share, so that one must leave enough of both. A text with many changes of its own
    starts with unique shingles and meets nobody. Nor can two nodes share more shingles of one class of
    hashes than either holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(3).to_pylist()):
                found = shingle_set(text.encode(), width)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
                one = batch.select([0, 1, 2]).take(pa.array(np.full(len(hashes), row)))
                yield one.append_column("shingle", pa.array(hashes.view(np.int64)))

    rows = materialize(nodes.select("node", "shingles", "component").join(texts, "node").mapInArrow(
        run, "node bigint, shingles bigint, component bigint, shingle bigint"), "shingles")
    times = rows.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    common = materialize(rows.join(times, "shingle"), "common-shingles")
    kinds = common.groupBy("node").agg(F.count("*").alias("common"), F.array(*(
        F.count_if(F.pmod("shingle", F.lit(CLASSES)) == c).cast("int") for c in range(CLASSES))).alias("kinds"))
    # Unique shingles come first in the order, so they only move the others back.
    rarest = F.row_number().over(Window.partitionBy("node").orderBy("times", "shingle"))
    first = common.withColumn("place", rarest).join(kinds, "node").withColumn("left", F.expr("common - place")).where(
        f"100 * (left + 1) >= {percent} * shingles").select("shingle", "node", "shingles", "component", "left", "kinds")
    first = materialize(first, "rare-shingles")
    other = first.select("shingle", F.struct("node", "shingles", "component", "left", "kinds").alias("o"))
    least = f"{percent} * (shingles + o.shingles)"
    enough = f"{100 + percent} * (1 + least(left, o.left)) >= {least}"
    alike = f"{100 + percent} * aggregate(zip_with(kinds, o.kinds, (x, y) -> least(x, y)), 0, (x, y) -> x + y) >= {least}"
    return first.join(other, "shingle").where(f"node > o.node and component <> o.component and {enough} and {alike}").select(
        F.col("node").alias("a"), F.col("o.node").alias("b"))
