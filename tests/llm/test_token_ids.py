"""Encoding, token files and packing, held against the tokenizers library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from podium.llm.arrowtext import span_hashes
from podium.llm.packing import pack_documents, pack_tiers
from podium.llm.pieces import ColumnEncoder
from podium.llm.tokenfiles import read_token_files, write_token_files

ODD = [
    "a\n\nb  c", "x \n y", "  lead", "trail  ", "tab\tx", "it's we'll 'tis don''t", "é, à! ñandú×÷ a b 　 c",
    "<|endoftext|> hi", "", None, "\n", "a\n", "\na", "12 345 a1b2", "#@!$ %^", "Ünï İ ſ K", "\r\n x", "日本 語。 x",
    "x's !!'s", "\x00a\x01 b", "👍🏽 ok", "a _b_ c", "½ ² x²", "word " * 3000, "same", "same",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_columns_are_encoded_as_the_library_encodes_each_text(name):
    encoder = ColumnEncoder(vocabulary(name))
    for texts in (ODD, ODD[::-1]):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_that_share_a_hash_keep_their_own_ids(name):
    # Made up for the test: this sequence and its opposite have equal sums in every polynomial hash of 64 bits.
    ups = [i.bit_count() % 2 for i in range(2048)]
    texts = ["".join("ab"[up] for up in ups), "".join("ba"[up] for up in ups)]
    hashes = [int(span_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0]), np.array([len(t)]))[0]) for t in texts]
    assert hashes[0] == hashes[1]
    for together in (texts, texts[:1], texts[1:]):
        encoder = ColumnEncoder(vocabulary(name))
        for _ in range(2):
            ids, offsets = encoder.encode(pa.array(together))
            for text, a, b in zip(together, offsets[:-1], offsets[1:], strict=True):
                assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder = ColumnEncoder(vocabulary(name))
    found = [encoder.encode(pa.array([text]))[0].tolist() for text in texts]
    assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_files_give_back_every_document_in_order(spark, scratch):
    rows = [(i * 3 % 26, text, "extra") for i, text in enumerate(ODD)] + [(None, "no key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string")
    write_token_files(docs, f"{scratch}/files", vocabulary("byte_bpe_50k.json"), end_id=0)
    library, at = ColumnEncoder(vocabulary("byte_bpe_50k.json")).tokenizer, 0
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert len(found) == len(rows)
    for row, (key, text, _) in zip(found, expected, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.key, row.start, row.n_tokens, row.ids) == (key, at, len(ids), ids)
        at += len(ids)


def test_token_files_of_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(docs, f"{scratch}/files", vocabulary("byte_bpe_50k.json"), end_id=0)
    assert read_token_files(spark, f"{scratch}/files").count() == 0


def test_packed_sequences_are_full_and_hold_every_id_once():
    lengths = [1, 1, 513, 4096, 9000, 700, 30, 2047, 2048, 2049, 5] * 7
    held, sizes = defaultdict(list), []
    for sequence in pack_tiers(lengths):
        sizes.append(sum(piece.length for piece in sequence))
        for piece in sequence:
            held[piece.document] += range(piece.start, piece.start + piece.length)
    assert all(size <= 4096 and size & (size - 1) == 0 for size in sizes)
    assert {d: sorted(ids) for d, ids in held.items()} == {d: list(range(n)) for d, n in enumerate(lengths)}


def test_pieces_carry_their_documents_ids(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string")
    library = ColumnEncoder(vocabulary("word_bpe_49k.json")).tokenizer
    pieces = defaultdict(list)
    for row in pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2).collect():
        pieces[row.doc_id].append(row)
    assert len(pieces) == len(ODD)
    for i, rows in pieces.items():
        ids = np.array([*library.encode(ODD[i] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length])
            at += row.length
        assert at == len(ids)
