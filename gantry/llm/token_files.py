"""Token ids of a corpus in a packed file format with random access.

Every id takes the fewest bits that hold the largest id of the vocabulary. Ids lie in
blocks of whole documents, in ascending order of the document key; a block row names
its documents, where each starts, and where the block starts in its part. A second small
table says where each part starts in the corpus, so a reader finds any range of ids by
arithmetic. Both tables are Parquet, which any shared store holds and Spark commits as
a whole even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantry.llm.tokens import library_encoder

#: A block is closed once it holds so many ids.
BLOCK_IDS = 65_536

BLOCKS = "part int, block int, bits int, first long, n_ids long, keys array<long>, sizes array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids one after the other, ``bits`` bits each, lowest bit first."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, touching only the bytes that hold them."""
    first, skip = divmod(start * bits, 8)
    raw = np.frombuffer(packed, np.uint8)[first : (stop * bits + 7) // 8]
    each = np.unpackbits(raw, bitorder="little")[skip : skip + (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :bits] = each
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 1, max_id: int = 49_407,
    key: str = "doc_id", text: str = "text",
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the packed tables under ``path``.

    ``max_id`` is the largest id of the vocabulary. A null or empty text is a document of
    the end id alone. Rows with a null key come first; repeated rows are all kept. No
    documents give empty tables.
    """
    bits = max(max_id, end_id).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer), TaskContext.get().partitionId()
        first = number = held = 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            values = np.concatenate(ids)
            row = [part, number, bits, first, len(values), list(keys), [len(x) for x in ids], pack(values, bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [pa.int32()] * 3 + [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.binary()])],
                names=["part", "block", "bits", "first", "n_ids", "keys", "sizes", "packed"],
            )

        for batch in batches:
            at, names = 0, batch.column(0).to_pylist()
            for values, ends in encoder.encode(batch.column(1)):
                for one in np.split(values, ends[:-1]):
                    keys.append(names[at])
                    ids.append(np.append(one, np.uint32(end_id)))
                    at, held = at + 1, held + len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield close()
                        first, number, held = first + held, number + 1, 0
                        keys.clear()
                        ids.clear()
        if ids:
            yield close()

    ordered = docs.select(F.col(key).cast("long"), F.col(text)).repartitionByRange(F.col(key))
    ordered.sortWithinPartitions(key).mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each written part, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("part_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    starts.coalesce(1).write.parquet(f"{path}/parts")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.parquet(f"{path}/parts").select("part", "part_start")
    return spark.read.parquet(f"{path}/blocks").join(parts, "part").withColumn("start", F.expr("part_start + first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers) of every document."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["keys"], pa.int64()),
                        pa.array(row["start"] + ends - row["sizes"], pa.int64()),
                        pa.array(row["sizes"], pa.int64()),
                        pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    ],
                    names=["key", "start", "n_tokens", "ids"],
                )

    columns = ["start", "n_ids", "bits", "keys", "sizes", "packed"]
    return _blocks(spark, path).select(columns).mapInArrow(unpacked, "key long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the corpus; only the blocks that hold them are unpacked."""
    rows = _blocks(spark, path).filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    found = rows.select("start", "n_ids", "bits", "packed").orderBy("start").toLocalIterator()
    parts = [unpack(r.packed, r.bits, max(0, start - r.start), min(r.n_ids, stop - r.start)) for r in found]
    return np.concatenate([np.array([], "<u4"), *parts])
