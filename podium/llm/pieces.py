"""Fast exact encoding of whole columns with the tokenizers library.

The library spends most of its time on words it has seen before. Here a text is cut at places where
its tokenizer always starts a new word, every distinct piece is encoded by the library once, and the
ids of a column are gathered from those of its pieces.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from podium.llm.arrowtext import span_hashes, text_blocks

MAX_PIECES = 1_500_000
MAX_PIECE_BYTES = 64 << 20
_SLOTS = 1 << 22

# Classes of bytes. Pieces are cut between letters, digits, other signs and white space, but never
# beside an apostrophe (contractions) or a byte whose character is not known to be a letter.
_OTHER, _SPACE, _BREAK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE = range(7)
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] = _SIGN
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_CLASS[0x30:0x3A] = _DIGIT
_CLASS[[0x20, 0x0A, 0x27]] = _SPACE, _BREAK, _APOSTROPHE


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at every text and wherever any tokenizer word surely ends."""
    kind = _CLASS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # two-byte letters from À to ÿ, but for × and ÷
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    cut = np.zeros(len(data) + 1, bool)
    before, after = kind[:-1], kind[1:]
    solid = (before >= _LETTER) & (after >= _LETTER)
    cut[1:-1] = solid & (before != after) & (before != _APOSTROPHE) & (after != _APOSTROPHE)
    cut[1:-1] |= (before >= _LETTER) & ((after == _SPACE) | (after == _BREAK))
    # After a line break only where it stands alone: runs of white space are words of their own.
    alone = np.flatnonzero((before[1:] == _BREAK) & (before[:-1] >= _LETTER) & (after[1:] >= _LETTER)) + 2
    cut[alone] = True
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class ColumnEncoder:
    """Ids of whole text columns, equal to the library's with ``add_special_tokens=False``."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.slots = np.zeros(_SLOTS, np.uint64)
        self.places = np.zeros(_SLOTS, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.text_starts = np.zeros(1, np.int64)
        self.text = np.zeros(0, np.uint8)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows end to end and the n + 1 offsets between rows. NULL has no ids."""
        parts, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_blocks(column):
            ids, sizes = self._block(data, offsets)
            parts.append(ids)
            counts.append(sizes)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(rows, np.int64)
        raw = data.tobytes()
        if any(token in raw for token in self.added):
            return self._whole(raw, offsets)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        # Hash 0 marks a free slot of the table.
        places = self._places(np.maximum(span_hashes(data, starts, ends), np.uint64(1)), raw, starts, ends)
        if not self._same_bytes(places, data, starts):
            return self._whole(raw, offsets)
        sizes = self.starts[places + 1] - self.starts[places]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(self.starts[places] - upto[:-1], sizes) + np.arange(upto[-1])
        return self.pool[take], np.diff(upto[np.searchsorted(starts, offsets)])

    def _same_bytes(self, places: np.ndarray, data: np.ndarray, starts: np.ndarray) -> bool:
        """Whether every piece has the bytes of the known one that its hash led to."""
        sizes = np.diff(starts, append=len(data))
        known = self.text_starts[places]
        if not np.array_equal(self.text_starts[places + 1] - known, sizes):
            return False
        return np.array_equal(self.text[np.repeat(known - starts, sizes) + np.arange(len(data))], data)

    def _whole(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block whose texts go to the library as they are.

        That is so if one spells out an added token, which may span pieces, or if two pieces share a hash.
        """
        texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        found = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]
        return np.concatenate(found), np.array([len(ids) for ids in found])

    def _places(self, keys, raw, starts, ends) -> np.ndarray:
        """Each piece's place in the pool; unseen pieces are encoded first."""
        found = self._look_up(keys)
        if (new := np.flatnonzero(found < 0)).size:
            _, first = np.unique(keys[new], return_index=True)
            if len(self.starts) + len(first) > MAX_PIECES or len(self.text) > MAX_PIECE_BYTES:
                self._forget()
                new = np.arange(len(keys))
                _, first = np.unique(keys, return_index=True)
            chosen = new[first]
            self._learn(keys[chosen], [raw[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
            found[new] = self._look_up(keys[new])
        return found

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left, slot = np.arange(len(keys)), (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        while left.size:
            there = self.slots[slot]
            hit = there == keys[left]
            found[left[hit]] = self.places[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + 1) & (_SLOTS - 1)
        return found

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        order, ids, sizes = self._encode_pieces(pieces)
        keys = keys[order]
        places = np.arange(len(keys)) + len(self.starts) - 1
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.pool = np.concatenate([self.pool, ids])
        texts = [pieces[i].encode() for i in order]
        self.text_starts = np.append(self.text_starts, self.text_starts[-1] + np.cumsum([len(text) for text in texts]))
        self.text = np.append(self.text, np.frombuffer(b"".join(texts), np.uint8))
        left, slot = np.arange(len(keys)), (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        while left.size:
            free = self.slots[slot] == 0
            self.slots[slot[free]] = keys[left[free]]
            won = self.slots[slot] == keys[left]
            self.places[slot[won]] = places[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & (_SLOTS - 1)

    def _encode_pieces(
        self, pieces: list[str], together: int = 400
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which pieces were encoded, their ids end to end, and how many each has.

        Most are encoded many at a time, on lines of their own; those with inner space go alone.
        """
        plain = [i for i, p in enumerate(pieces) if p.isprintable() and " " not in p[1:] and p != " "]
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(plain), together):
            lines = [pieces[i] for i in plain[k:k + together]]
            line_starts = np.cumsum([0, *(len(p) + 1 for p in lines)])
            result = self.tokenizer.encode("\n".join(lines), add_special_tokens=False)
            at = np.array([a for a, _ in result.offsets], np.int64)
            line = np.searchsorted(line_starts, at, "right") - 1
            own = at < line_starts[line + 1] - 1  # the rest are the line breaks between pieces
            ids.append(np.array(result.ids, np.uint32)[own])
            sizes.append(np.bincount(line[own], minlength=len(lines)))
        odd = sorted(set(range(len(pieces))).difference(plain))
        for i in odd:
            ids.append(np.array(self.tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32))
            sizes.append(np.array([len(ids[-1])]))
        return plain + odd, np.concatenate(ids), np.concatenate(sizes)


@lru_cache(maxsize=1)
def column_encoder(path: str) -> ColumnEncoder:
    """One encoder per Python worker, so that its known pieces last from task to task."""
    return ColumnEncoder(path)
