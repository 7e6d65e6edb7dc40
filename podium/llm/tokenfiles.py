"""Token ids of a corpus as flat binary files with 64-bit offsets, read through memory maps.

A folder holds, for each part, ``part-N.ids`` (unsigned 16-bit ids if the vocabulary fits, else
32-bit), ``part-N.offsets`` (n + 1 signed 64-bit positions inside the part) and ``part-N.keys``
(signed 64-bit document keys), all little-endian, and a small Parquet table ``parts`` that gives
each part's place in the whole: how many documents and ids all parts before it hold.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from podium.llm.pieces import column_encoder

NULL_KEY = -(1 << 63)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every text, adds ``end_id`` and writes the ids in ascending order of the key.

    ``folder`` is a new folder that driver and executors share, as a path or URI that pyarrow can
    open. NULL texts count as empty and hold the end id alone. Keys are whole numbers; a NULL key
    comes first and is written as the smallest 64-bit number. Rows with equal keys are all written,
    in order of their text's hash. A task that runs again writes the same part again, and a part
    appears under its name only when it is complete.
    """
    ordered = docs.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text")
    )
    order = ["key", F.xxhash64("text")]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer)
        wide = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) > 1 << 16
        store, base = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        draft = f"{base}/draft-{part}-{uuid.uuid4().hex}"
        keys, sizes = [], []
        with store.open_output_stream(draft + ".ids") as out:
            for batch in batches:
                ids, offsets = encoder.encode(batch.column(1))
                out.write(np.insert(ids, offsets[1:], end_id).astype("<u4" if wide else "<u2"))
                keys.append(np.asarray(batch.column(0), "<i8"))
                sizes.append(np.diff(offsets) + 1)
        if not keys:
            store.delete_file(draft + ".ids")
            return
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        for name, values in (("offsets", ends.astype("<i8")), ("keys", np.concatenate(keys))):
            with store.open_output_stream(f"{draft}.{name}") as out:
                out.write(values)
        for name in ("ids", "offsets", "keys"):
            store.move(f"{draft}.{name}", f"{base}/part-{part}.{name}")
        row = [[part], [len(ends) - 1], [int(ends[-1])], [4 if wide else 2]]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in row], names=["part", "documents", "ids", "width"])

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    # One small row a part comes to the driver; each part starts where those before it end.
    parts = sorted(ordered.mapInArrow(run, "part bigint, documents bigint, ids bigint, width bigint").collect())
    rows = [
        (*part, before_documents, before_ids)
        for part, before_documents, before_ids in zip(
            parts,
            accumulate((p.documents for p in parts), initial=0),
            accumulate((p.ids for p in parts), initial=0),
            strict=False,
        )
    ]
    docs.sparkSession.createDataFrame(
        rows, "part bigint, documents bigint, ids bigint, width bigint, first_document bigint, first_id bigint"
    ).coalesce(1).write.parquet(f"{folder}/parts")


def open_part(folder: str, part: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's keys, offsets and ids; memory-mapped where the folder is a file system of the machine."""
    store, base = fs.FileSystem.from_uri(folder)

    def load(name: str, kind: str) -> np.ndarray:
        path = f"{base}/part-{part}.{name}"
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with store.open_input_stream(path) as file:
            return np.frombuffer(file.read(), kind)

    return load("keys", "<i8"), load("offsets", "<i8"), load("ids", f"<u{width}")


def read_token_files(
    spark: SparkSession, folder: str, column: str = "ids array<int>",
    value: Callable[[np.ndarray], object] = np.ndarray.tolist,
) -> DataFrame:
    """(key, start, n_tokens, column): every document of a folder of token files.

    ``start`` counts the ids of all documents before it. The last column holds ``value`` of the
    document's ids, by default the ids themselves.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    parts = parts.repartition(max(parts.count(), 1), "part")
    name, kind = column.split(" ", 1)
    arrow_kind = to_arrow_type(DataType.fromDDL(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                keys, offsets, ids = open_part(folder, part["part"], part["width"])
                for k in range(0, len(keys), 4096):
                    own, ends = np.array(keys[k:k + 4096]), np.array(offsets[k:k + 4097])
                    values = [value(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                    yield pa.record_batch(
                        [pa.array(own, mask=own == NULL_KEY), pa.array(part["first_id"] + ends[:-1]),
                         pa.array(np.diff(ends)), pa.array(values, arrow_kind)],
                        names=["key", "start", "n_tokens", name],
                    )

    return parts.mapInArrow(run, f"key bigint, start bigint, n_tokens bigint, {name} {kind}")


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))
