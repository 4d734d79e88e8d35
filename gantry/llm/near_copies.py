"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the bag of its five-word shingles. BagMinHash signs it: every shingle has a
Poisson process over (weight, time), cut into weight intervals of doubling width, and only
the points below the shingle's count belong to the document. Each signature slot keeps its
earliest point, so two slots agree with the probability of the bags' weighted Jaccard
similarity. Bands of slots give candidates, and the true overlap of the bags decides.

Documents that share a band are not paired with each other. They are compared with the
band's smallest document first, which settles most bands. Where one still holds several
components, the documents outside its main component are compared with all others, block
by block, and only links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.components import components
from gantry.operators.materialize import cut_lineage
from gantry.session import run_dir

SHINGLE_WORDS = 5
BANDS, BAND_SLOTS = 24, 5  # a pair at 0.8 shares no band once in 14,000 times
SLOTS = BANDS * BAND_SLOTS

#: Members of a band compared in one go.
BLOCK_ROWS = 512
#: Shared elements counted at a time.
ELEMENTS = 8192

#: Words signed at a time.
SLICE_WORDS = 400_000
REMEMBERED = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle."""
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for i in range(min(len(words), SHINGLE_WORDS)):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
    return out


def bag_min_hash(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, docs: int) -> np.ndarray:
    """Signatures of ``docs`` bags given as (document, distinct shingle, count) rows."""
    # One node for each weight interval [0, 1), [1, 2), [2, 4), ... that a count reaches into.
    depth = np.ceil(np.log2(count)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(count)), depth)
    level = np.arange(len(of)) - np.repeat(np.cumsum(depth) - depth, depth)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    doc, room = doc[of], count[of] - low
    seed = mix(shingle[of] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(of))
    first = np.full(docs * SLOTS, np.inf)
    step = 0
    while len(doc):
        step = (step + 0x9E3779B97F4A7C15) % (1 << 64)
        a = mix(seed + np.uint64(step))
        b = mix(a)
        time = time - np.log(((a >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width
        inside = np.floor((b >> np.uint64(32)).astype(float) * 2.0**-32 * width) < room
        slot = doc * SLOTS + ((b & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(first, slot[inside], time[inside])
        live = time < first.reshape(docs, SLOTS).max(1)[doc]
        doc, room, seed, time, width = doc[live], room[live], seed[live], time[live], width[live]
    return first.reshape(docs, SLOTS)


SKETCH = "key long, print binary, bands array<long>, bag binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int | None, np.ndarray]] = []
    size, hashes = 0, {}
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").lower().split()
            if len(hashes) > REMEMBERED:
                hashes.clear()
            for w in set(words).difference(hashes):
                hashes[w] = xxhash.xxh3_64_intdigest(w)
            held.append((key, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))))
            size += len(words)
            if size >= SLICE_WORDS:
                yield _signed(held)
                held, size = [], 0
    if held:
        yield _signed(held)


def _signed(held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    bags = [np.sort(shingles(words)) if len(words) else np.array([], np.uint64) for _, words in held]
    every = np.concatenate(bags)
    doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    new = np.append(True, (every[1:] != every[:-1]) | (doc[1:] != doc[:-1]))[: len(every)]
    starts = np.flatnonzero(new)
    count = np.diff(np.append(starts, len(every)))
    times = bag_min_hash(doc[starts], every[starts], count, len(bags)).view(np.uint64).reshape(len(bags), BANDS, BAND_SLOTS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bags), BANDS)).copy()
    for i in range(BAND_SLOTS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + times[:, :, i])
    # The nth copy of a shingle is an element of its own, so sets stand for bags.
    nth = np.arange(len(every)) - np.repeat(starts, count)
    elements = (mix(every + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) >> np.uint64(32)).astype("<u4")
    ends = np.cumsum([len(b) for b in bags])[:-1]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([k for k, _ in held], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(b.tobytes()) if len(b) else None for b in bags], pa.binary()),
            pa.array([x if len(b) else [] for x, b in zip(bands.view(np.int64).tolist(), bags)], pa.list_(pa.int64())),
            pa.array([np.unique(e).tobytes() for e in np.split(elements, ends)], pa.binary()),
        ],
        names=["key", "print", "bands", "bag"],
    )


def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of two bags."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
        both = np.sort(np.concatenate([x, y]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / (len(both) - common))
    return pa.array(out, pa.float64())


def _compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """``a, b, similarity`` of distinct pairs."""
    left = bags.select(F.col("key").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("key").alias("b"), F.col("bag").alias("bag_b"))
    both = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    return cut_lineage(both.select("a", "b", F.arrow_udf(_overlap, "double")("bag_a", "bag_b").alias("similarity")))


def _open_bands(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the bands that still hold two components or more, with their ``component``."""
    names = components(links).withColumnRenamed("node", "key")
    named = members.drop("component").join(names, "key", "left").withColumn("component", F.coalesce("component", "key"))
    spread = named.groupBy("band").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).filter("_lo <> _hi")
    return cut_lineage(named.join(spread.select("band"), "band"))


def overlaps(bags: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each bag in ``rows`` with each in ``columns`` (places in ``bags``)."""
    sizes = np.array([len(b) for b in bags])
    _, element, times = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(bags)), sizes)
    shared = times[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, ELEMENTS):
        a, b = np.searchsorted(element, [start, start + ELEMENTS])
        has = np.zeros((len(bags), ELEMENTS), np.float32)
        has[owner[a:b], element[a:b] - start] = 1
        common += has[rows] @ has[columns].T
    return common / (sizes[rows][:, None] + sizes[columns] - common)


def comparison_cells(members: DataFrame) -> DataFrame:
    """Where the documents of each band meet: ``key`` and its place in each ``cell``.

    A band's documents are dealt into blocks. Every block of documents outside the main
    component meets every block of the band in a cell of its own. Cells of bands with a
    single block share a ``group``, so that small ones don't each cost a task's round trip.
    """
    counts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    bands = counts.groupBy("band").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    blocks, outer = F.ceil(F.col("all") / BLOCK_ROWS), F.ceil((F.col("all") - F.col("most")) / BLOCK_ROWS)
    dealt = members.select("band", "key", "component").join(bands, "band").withColumns({
        "blocks": blocks, "outer": outer, "outside": F.col("component") != F.col("main"),
    }).withColumns({"column": F.pmod(F.xxhash64("key"), "blocks"), "row": F.pmod(F.xxhash64("key"), "outer")})
    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))
    cells = dealt.withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(down, across)).otherwise(down)))
    groups = max(1, members.count() // (2 * BLOCK_ROWS))
    return cells.select(
        "key", "component", "blocks", F.xxhash64("band", "cell.i", "cell.j").alias("cell"),
        (F.col("outside") & (F.col("row") == F.col("cell.i"))).alias("in_row"), (F.col("column") == F.col("cell.j")).alias("in_column"),
    ).withColumn("group", F.when(F.col("blocks") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(groups)))).drop("blocks")


def _remaining_links(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Links between the components of each band, as ``a, b``."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("cell")
        cell, key, component = (group.column(c).to_numpy() for c in ("cell", "key", "component"))
        in_row, in_column = (group.column(c).to_numpy() for c in ("in_row", "in_column"))
        every = [np.frombuffer(b, "<u4") for b in group.column("bag").to_pylist()]
        found = [np.empty((0, 2), np.int64)]
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        for start, end in zip(cuts, cuts[1:]):
            rows, columns = np.flatnonzero(in_row[start:end]), np.flatnonzero(in_column[start:end])
            if len(rows) and len(columns):
                near = overlaps(every[start:end], rows, columns) >= least - 1e-6
                near &= component[start:end][rows][:, None] != component[start:end][columns]
                a, b = np.nonzero(near)
                found.append(np.column_stack([key[start + rows[a]], key[start + columns[b]]]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return cut_lineage(comparison_cells(members).join(bags, "key").groupBy("group").applyInArrow(compare, "a long, b long").distinct())


def near_copy_classes(docs: DataFrame, *, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id`` of every row: the smallest key among the documents connected by
    links of similarity ``least`` or more.

    Words are lower-cased and separated by white space. A text under five words is one
    shingle. Null and empty texts are like nothing, not even each other. Rows that share a
    key count as one document; a row with a null key has a null class. ``key`` must be an
    integer column.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near-copies")
    docs.select(F.col(key).cast("long").alias("key"), F.col(text)).mapInArrow(_sketch, SKETCH).write.parquet(path)
    sketches = spark.read.parquet(path)

    # Equal bags first: only the smallest key of each goes on.
    exact = cut_lineage(sketches.filter("print is not null and key is not null").groupBy("print").agg(F.min("key").alias("first"), F.first("bands").alias("bands")))
    entries = exact.select(F.col("first").alias("key"), "bands").distinct().withColumn("band", F.explode("bands"))
    shared = entries.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("_last")).filter("hub <> _last").drop("_last")
    members = cut_lineage(entries.select("band", "key").join(shared, "band"))
    wanted = members.select("key").distinct()
    bags = cut_lineage(sketches.select("key", "bag").filter("key is not null").join(wanted, "key", "left_semi"))

    to_hub = _compared(members.filter("key <> hub").select(F.col("hub").alias("a"), F.col("key").alias("b")), bags)
    near = lambda pairs: pairs.filter(F.col("similarity") >= least).select("a", "b")
    links = near(to_hub)

    links = links.union(_remaining_links(_open_bands(members, links), bags, least))

    # Rows that share a key link the bags they have.
    same_key = sketches.filter("print is not null and key is not null").select("key", "print").join(exact.select("print", "first"), "print")
    tied = same_key.filter("key <> first").groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("b")).filter("a <> b")
    names = components(links.union(tied.select("a", "b")))
    classes = same_key.groupBy("key").agg(F.min("first").alias("first")).join(names.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("key", F.coalesce("component", "first").alias("class_id"))
    return sketches.select("key").join(classes, "key", "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"))


def drop_near_copies(docs: DataFrame, *, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each class, once; rows with a null key all stay."""
    classes = near_copy_classes(docs, least=least, key=key, text=text)
    dropped = classes.filter(F.col(key) != F.col("class_id")).select(key).distinct()
    kept = docs.join(dropped, key, "left_anti")
    if classes.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").isEmpty():
        return kept
    return kept.filter(F.col(key).isNotNull()).dropDuplicates([key]).union(kept.filter(F.col(key).isNull()))
