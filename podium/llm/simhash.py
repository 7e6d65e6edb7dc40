"""SimHash near-duplicate groups, linked by a generalised pigeonhole search on the fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrowtext import text_blocks
from podium.operators.components import connected_components
from podium.session import materialize

BITS = 64
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def text_fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' 64-bit hashes.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a
    shingle has one shingle, all its words; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(len(words) - shingle + 1, 1)
    lasts = ends[-count:].tolist()
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, lasts, strict=True)], np.uint64)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    set_bits = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    majority = (2 * set_bits.ravel() > count).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint_column(column: pa.Array, shingle: int, seed: int = 42) -> Iterator[int]:
    for _, data, offsets in text_blocks(column):
        raw = data.tobytes()
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            yield text_fingerprint(raw[a:b], shingle, seed)


def add_fingerprint(docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """(key, fingerprint BIGINT) of every row; the 64 bits are read as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(fingerprint_column(batch.column(1), shingle), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint bigint")


# A pair within d bits, its 64 bits split into m parts, differs by at most t[i] bits in some part i
# if the thresholds t add up to d - m + 1 (-1 leaves a part out). So one side is probed with all
# values within t[i] bits of its part, the other with the value itself.

class ProbePlan(NamedTuple):
    parts: list[list[int]]
    thresholds: list[int]
    cost: float


def plan_probes(sample: np.ndarray, total: int, distance: int, pair_cost: float = 20) -> ProbePlan:
    """The cheapest split of the bits and their thresholds for ``total`` distinct fingerprints.

    ``sample`` holds some of the fingerprints; it only steers cost, every plan finds all pairs. A
    candidate pair counts as ``pair_cost`` probe rows, since pairs grow with the square of the table.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
    plans = [_plan(bits, total, distance, m, pair_cost) for m in range(2, distance + 2)] or [
        ProbePlan([list(range(BITS))], [distance], 0)]
    return min(plans, key=lambda plan: plan.cost)


def _plan(bits: np.ndarray, total: int, distance: int, m: int, pair_cost: float) -> ProbePlan:
    parts = correlated_parts(bits, m)
    pairs = total * (total - 1) / 2
    # cheapest[s]: the least cost of the parts so far with thresholds that add up to s
    cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        near = _share_within(bits[:, part], distance)
        costs = {-1: 0.0} | {
            t: total * (1 + sum(math.comb(len(part), k) for k in range(t + 1))) + pair_cost * pairs * near[t]
            for t in range(distance + 1)
        }
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in cheapest.items():
            for t, more in costs.items():
                if done + t not in step or cost + more < step[done + t][0]:
                    step[done + t] = (cost + more, [*chosen, t])
        cheapest = step
    cost, thresholds = cheapest[distance - m + 1]
    return ProbePlan(parts, thresholds, cost)


def correlated_parts(bits: np.ndarray, m: int) -> list[list[int]]:
    """Splits the bits into m parts of like width, each holding the bits that go together most."""
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    together = np.abs(centred.T @ centred / np.outer(spread, spread))
    free, parts = list(range(BITS)), []
    for k in range(m):
        part = [free.pop(0)]
        while len(part) < (BITS + k) // m:
            part.append(free.pop(int(np.argmax(together[np.ix_(part, free)].mean(0)))))
        parts.append(sorted(part))
    return parts


def _share_within(bits: np.ndarray, distance: int) -> np.ndarray:
    """The estimated share of pairs that differ by at most 0, 1, ... ``distance`` of these bits."""
    ones = bits.mean(0)
    apart = np.array([1.0])  # the chances of 0, 1, ... differing bits if bits were independent
    for p in 2 * ones * (1 - ones):
        apart = np.convolve(apart, [1 - p, p])
    n = len(bits)
    seen = np.zeros(distance + 1)
    if n > 1:
        differ = np.rint(bits.sum(1)[:, None] + bits.sum(1)[None, :] - 2 * bits @ bits.T)
        seen = np.array([((differ <= t).sum() - n) / (n * (n - 1)) for t in range(distance + 1)])
    return np.maximum(seen, np.cumsum(apart)[:distance + 1])


def near_pairs(prints: DataFrame, distance: int = 3, sample: int = 2048) -> DataFrame:
    """Pairs (a, b, a_node, b_node) of distinct fingerprints that differ by 1 to ``distance`` bits.

    ``prints`` holds each (fingerprint, node) once. At most ``sample`` fingerprints come to the
    driver, to choose the cheapest way of probing.
    """
    total = prints.count()
    if total < 2:
        return prints.select(
            F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"), F.col("node").alias("a_node"),
            F.col("node").alias("b_node")).limit(0)
    drawn = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample).select("fingerprint")
    known = np.array([row[0] for row in drawn.collect()], np.int64).view(np.uint64)
    plan = plan_probes(known, total, distance)

    def signed(bits: Iterable[int]) -> int:
        value = sum(1 << b for b in bits)
        return value - (1 << BITS) if value >> (BITS - 1) else value

    exact, probes = [], []
    for part, (bits, most) in enumerate(zip(plan.parts, plan.thresholds, strict=True)):
        if most < 0:
            continue
        exact.append((part, signed(bits), 0))
        probes += [(part, signed(bits), signed(flip)) for k in range(most + 1) for flip in combinations(bits, k)]

    def keyed(masks: list[tuple[int, int, int]], side: str) -> DataFrame:
        table = F.array(*(F.struct(*(F.lit(x).cast("bigint") for x in mask)) for mask in masks))
        return prints.select(
            F.col("fingerprint").alias(side), F.col("node").alias(f"{side}_node"), F.explode(table).alias("m")
        ).select(
            side, f"{side}_node", F.col("m.col1").alias("part"),
            F.col(side).bitwiseAND(F.col("m.col2")).bitwiseXOR(F.col("m.col3")).alias("value"),
        )

    return (
        keyed(probes, "a").join(keyed(exact, "b"), ["part", "value"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b", "a_node", "b_node").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """(key, fingerprint BIGINT, component): rows linked by chains of near-equal fingerprints.

    Two rows are linked if their fingerprints differ by at most ``distance`` bits; ``component`` is
    the smallest key that can be reached, the row's own included. Rows with one fingerprint are
    linked as one node, so copies cost nothing in the search. NULL and empty texts have fingerprint
    0 and are linked like any others. Rows with a NULL key are kept; they count in no component's
    smallest key, which is NULL only if all its keys are. Repeated rows stay. Other columns of
    ``docs`` are not read.
    """
    prints = materialize(add_fingerprint(docs, key, text, shingle), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprint-nodes")
    pairs = near_pairs(nodes.where("node is not null"), distance)
    linked = connected_components(pairs, "a_node", "b_node")
    # Only linked fingerprints and those of several rows get another component than the row's own key.
    moved = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return prints.join(materialize(moved, "fingerprint-components"), "fingerprint", "left").select(
        key, "fingerprint", "component"
    )


def keep_first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their near-duplicate group.

    Of repeated rows under one key all stay. Rows with a NULL key stay: nothing names their group.
    """
    groups = near_duplicate_groups(docs, key, text)
    dropped = groups.where(F.col(key) != F.col("component")).select(key).distinct()
    return docs.join(dropped, key, "left_anti")
