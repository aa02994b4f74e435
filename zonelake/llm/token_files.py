"""Token-id files with byte planes: documents' ids in key order, compressed, with an index in each chunk.

A file set is a Parquet table of chunks. A chunk holds the ids of consecutive
documents, cut into blocks of ``BLOCK_IDS`` ids. A block is transposed, so that
the lowest bytes of all its ids come first, then the second bytes and so on, and
each of these four planes is one zstandard frame. Ids of a vocabulary under
65,536 leave two planes of zeros, and high bytes repeat, so planes compress
better than whole ids. The chunk's index names its documents, their token
counts, the size of every frame and the ids before it in its part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.llm.encoding import encoder
from zonelake.llm.storage import returning_memory, text_rows
from zonelake.llm.text_arrays import text_slices

BLOCK_IDS = 1 << 16
#: A chunk is closed once it holds this many ids; one longer document makes a longer chunk.
CHUNK_IDS = 1 << 19
_FILES = "part int, chunk int, start long, n_ids long, keys array<long>, counts array<long>, frame_sizes array<int>, frames binary"


def pack_planes(ids: np.ndarray, level: int = 3) -> tuple[list[int], bytes]:
    """Compress unsigned 32-bit ids as byte planes; returns the frames' sizes and the frames."""
    import zstandard

    compress, frames = zstandard.ZstdCompressor(level=level).compress, []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = np.ascontiguousarray(ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T)
        frames += [compress(plane.tobytes()) for plane in planes]
    return [len(x) for x in frames], b"".join(frames)


def unpack_planes(sizes: list[int], frames: bytes) -> np.ndarray:
    """Restore the ids that ``pack_planes`` compressed."""
    import zstandard

    expand, at, blocks = zstandard.ZstdDecompressor().decompress, 0, []
    for i in range(0, len(sizes), 4):
        planes = []
        for size in sizes[i : i + 4]:
            planes.append(np.frombuffer(expand(frames[at : at + size]), np.uint8))
            at += size
        blocks.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of the integer ``key``.

    ``end_id`` follows each document. A null text counts as empty and rows with
    equal keys are all kept, in any order; rows without a key come first. Other
    columns are ignored. An empty table gives an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        tail, keys, ids, held = np.uint32(end_id).tobytes(), [], [], 0

        def close() -> pa.RecordBatch:
            sizes, frames = pack_planes(np.frombuffer(b"".join(ids), "<u4"))
            row = (part, chunk, start, held, list(keys), [len(x) // 4 for x in ids], sizes, frames)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], [x.split()[0] for x in _FILES.split(", ")])

        for batch in batches:
            for at, texts in text_slices(batch.column(1), 4 << 20):
                for k, found in zip(batch.column(0).slice(at, len(texts)).to_pylist(), encoder(tokenizer_file).encode(texts), strict=True):
                    keys.append(k)
                    ids.append(found + tail)
                    held += len(ids[-1]) // 4
                    if held >= CHUNK_IDS:
                        yield close()
                        chunk, start, keys, ids, held = chunk + 1, start + held, [], [], 0
        if ids:
            yield close()

    rows = text_rows(docs, key, text)
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    rows.mapInArrow(returning_memory(encode), _FILES).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``key``, ``start`` (ids before the document), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_FILES).parquet(path)
    # One row for each task that wrote: small enough to broadcast whatever the corpus.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("ids_in_part").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, keys, counts, sizes, frames = (batch.column(i)[row].as_py() for i in range(5))
                ids, ends = unpack_planes(sizes, frames), np.cumsum([0, *counts])
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                columns = [pa.array(keys, pa.int64()), pa.array(first + ends[:-1]), pa.array(counts, pa.int64()), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])

    chunks = files.join(F.broadcast(parts), "part").select(
        (F.col("start") + F.col("before")).alias("start"), "keys", "counts", "frame_sizes", "frames"
    )
    return chunks.mapInArrow(decode, "key long, start long, n_tokens long, ids binary")
