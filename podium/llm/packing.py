"""Packing of documents into training sequences of several lengths, without padding."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from podium.llm.pieces import column_encoder

TIERS = (512, 1024, 2048, 4096)
BLOCK_TOKENS = 1 << 21
GROUP_TOKENS = 1 << 17


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_tiers(lengths: Iterable[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Packs documents of these lengths into sequences whose sizes are tiers, all of them full.

    Documents of the longest tier or more give whole windows. What is left is routed to the
    shortest tier that holds it. Each tier is packed from the longest on: a document opens a
    window, and the gap behind it is filled from shorter documents, longest fit first; where none
    fits, one is cut. Only the rest of a last window can fall short of a tier; it is split into
    sequences of smaller powers of two.
    """
    longest, sequences, waiting = tiers[-1], [], []
    for document, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [[Piece(longest, document, start)] for start in range(0, whole, longest)]
        if length > whole:
            waiting.append(Piece(length - whole, document, whole))
    waiting.sort()
    while waiting:
        first = waiting.pop()
        window = next(tier for tier in tiers if tier >= first.length)
        sequence, gap = [first], window - first.length
        while gap and waiting:
            fit = bisect_right(waiting, gap, key=lambda piece: piece.length) - 1
            if fit >= 0:
                piece = waiting.pop(fit)
            else:
                cut = waiting.pop(0)
                piece = Piece(gap, cut.document, cut.start)
                insort(waiting, Piece(cut.length - gap, cut.document, cut.start + gap))
            sequence.append(piece)
            gap -= piece.length
        sequences += [sequence] if not gap else _powers_of_two(sequence)
    return sequences


def _powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    left, total = sequence[::-1], sum(piece.length for piece in sequence)
    while total:
        gap = size = 1 << (total.bit_length() - 1)
        part = []
        while gap:
            piece = left.pop()
            if piece.length > gap:
                left.append(Piece(piece.length - gap, piece.document, piece.start + gap))
                piece = piece._replace(length=gap)
            part.append(piece)
            gap -= piece.length
        yield part
        total -= size


def step_groups(sequences: list[list[Piece]], tokens: int = GROUP_TOKENS) -> list[int]:
    """A training step for each sequence, so that steps hold about ``tokens`` and cost about the same.

    Attention costs the square of each piece's length. Sequences are dealt from the most costly on
    to the step with the least cost so far among those with room.
    """
    sizes = np.array([sum(p.length for p in s) for s in sequences], np.int64)
    costs = np.array([sum(p.length**2 for p in s) for s in sequences], float)
    count = max(1, round(int(sizes.sum()) / tokens))
    room, spent = np.full(count, -(-int(sizes.sum()) // count), float), np.zeros(count)
    groups = np.zeros(len(sequences), np.int64)
    for i in np.lexsort((-sizes, -costs)):
        best = int(np.argmin(np.where(room >= sizes[i], spent, np.inf))) if (room >= sizes[i]).any() else int(np.argmax(room))
        groups[i] = best
        room[best] -= sizes[i]
        spent[best] += costs[i]
    return groups.tolist()


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document in its training sequence.

    (key, start, length, ids_crc32, doc_tokens, sequence_id, offset, tier, step_group): the piece
    holds ``length`` of the document's ids from ``start`` on and lies at ``offset`` of its
    sequence. A document's ids are those of its text and ``end_id``, so NULL and empty texts have
    one id. Every id lies in exactly one piece, and all sequences are full. Documents are packed
    where they are read, about two million ids at a time, so nothing is shuffled, no document
    leaves its task, and a task that runs again gives the same rows. Repeated rows and NULL keys
    are packed like others.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, tier bigint, step_group bigint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer)
        # Like monotonically_increasing_id: 33 bits for the numbers within a task.
        sequences = steps = TaskContext.get().partitionId() << 33
        for rows, ids, offsets in _token_blocks(batches, encoder, end_id):
            packed = pack_tiers(np.diff(offsets).tolist())
            groups = step_groups(packed)
            columns: list[list[int]] = [[] for _ in range(9)]
            for number, sequence in enumerate(packed):
                at, tier = 0, sum(piece.length for piece in sequence)
                for length, document, start in sequence:
                    a = int(offsets[document]) + start
                    values = (
                        document, start, length, zlib.crc32(ids[a:a + length]),
                        int(offsets[document + 1] - offsets[document]),
                        sequences + number, at, tier, steps + groups[number],
                    )
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                    at += length
            sequences += len(packed)
            steps += max(groups, default=-1) + 1
            yield pa.record_batch(
                [rows.take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=[key, *(field.split()[0] for field in schema.split(", ")[1:])],
            )

    return docs.select(key, text).mapInArrow(run, schema)


def _token_blocks(batches, encoder, end_id) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ids with end ids and offsets of whole documents, about ``BLOCK_TOKENS`` at a time."""
    keys, parts, sizes, held = [], [], [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            some = batch.slice(first, 512)
            ids, offsets = encoder.encode(some.column(1))
            keys.append(some.column(0))
            parts.append(np.insert(ids, offsets[1:], end_id).astype("<u4"))
            sizes.append(np.diff(offsets) + 1)
            held += len(parts[-1])
            if held >= BLOCK_TOKENS:
                yield pa.concat_arrays(keys), np.concatenate(parts), np.cumsum(np.concatenate([[0], *sizes]))
                keys, parts, sizes, held = [], [], [], 0
    if keys:
        yield pa.concat_arrays(keys), np.concatenate(parts), np.cumsum(np.concatenate([[0], *sizes]))
