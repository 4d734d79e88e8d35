"""Packing documents into training sequences of bounded length.

Documents fall at random into groups of bounded size. In each group the texts are
encoded, documents longer than a sequence are cut, and the pieces are placed first-fit
decreasing: the longest first, each into the first sequence with room. A tournament tree
over the sequences' free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.tokens import library_encoder

#: Text bytes of an average group.
GROUP_BYTES = 8_000_000
#: Text bytes encoded at a time: a group's texts, ids and pieces are in memory beside them.
SLICE_BYTES = 1_500_000

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and the room taken in it before; equal sizes keep their order."""
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i has the greater room of nodes 2i and 2i + 1
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_sequences(
    docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 1,
    key: str = "doc_id", text: str = "text", seed: int = 7,
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    Returns the key, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence. A null or empty text is a document of
    the end id alone; null keys and repeated rows are packed like any other. No documents
    give no pieces.
    """
    kind = docs.schema[key].dataType
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    # The group doesn't depend on the row's content, so repeated rows spread evenly.
    dealt = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.floor(F.rand(seed) * groups).cast("int").alias("group"))

    def packed(group: pa.Table) -> pa.Table:
        encoder = library_encoder(tokenizer)
        texts = group.column("text").combine_chunks()
        docs_ids = [
            np.append(one, np.uint32(end_id))
            for ids, ends in encoder.encode(texts, SLICE_BYTES) for one in np.split(ids, ends[:-1])
        ]
        pieces = [(d, at, ids[at : at + length]) for d, ids in enumerate(docs_ids) for at in range(0, len(ids), length)]
        sizes = np.array([len(ids) for _, _, ids in pieces])
        bins, offsets = first_fit_decreasing(sizes, length)
        number = group.column("group")[0].as_py()
        return pa.table({
            "key": group.column("key").take(pa.array([d for d, _, _ in pieces])),
            "start": pa.array([at for _, at, _ in pieces], pa.int64()),
            "length": pa.array(sizes, pa.int64()),
            "ids": pa.array([ids.tobytes() for _, _, ids in pieces], pa.binary()),
            "doc_tokens": pa.array([len(docs_ids[d]) for d, _, _ in pieces], pa.int64()),
            "sequence_id": pa.array((number << 32) + bins, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        })

    return dealt.groupBy("group").applyInArrow(packed, f"key {kind.simpleString()}, {PIECES}").withColumnRenamed("key", key)
