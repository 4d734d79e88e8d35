"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share a path from the root; a node is a distinct
sequence of turns. What a model reads once for a node it need not read again for every other
conversation below it, so the tree shows how much a prefix cache saves.

Distinct sequences are dealt by ranges of their order, so each shard holds neighbouring
branches, however many conversations begin alike. A shard packs its sequences into a
double-array trie: the child of node ``s`` by turn ``c`` lies at ``base[s] + c``, and
``check`` there names ``s``. Only nodes on a shard's border paths are shared with other
shards; their sums are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.session import run_dir

#: Bytes that stand for a turn in a path.
TURN_BYTES = 16
#: Turns of an average shard at most.
SHARD_TURNS = 500_000
#: Conversation keys whose digits are put together before they are hashed: those of one range of this width.
KEY_RANGE = 65_536
#: Free places tried for a family of children before it goes to the end.
TRIES = 64

NOTHING = hashlib.sha256(b"").hexdigest()


def conversation_turns(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: its key and ``turns``, an array of ``role`` and ``text``.

    Turns are ordered by number, null first, then by role and text; null roles and texts are
    empty. Repeated rows are turns of their own.
    """
    empty = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), *empty)))
    return turns.groupBy(F.col(key)).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class DoubleArray:
    """A trie over small integers in two arrays; node 0 is the root."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Pack the sequences ``codes[start : start + length]``."""
        self.base = np.zeros(2 * len(codes) + 2, np.int64)
        self.check = np.full(len(self.base), -1, np.int64)
        self.check[0] = 0
        self.free = 1  # no place before this one is free
        self.codes, self.starts, self.lengths = codes, starts, lengths
        width = int(codes.max(initial=0)) + 1
        nodes, rows, depth = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
        while len(rows := rows[lengths[rows] > depth]):
            code = codes[starts[rows] + depth]
            links = np.unique(nodes[rows] * width + code)
            self._add(links // width, links % width)
            nodes[rows] = self.base[nodes[rows]] + code
            depth += 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        self._reserve(self.free + count)
        reach = self.free + 2 * count + TRIES
        while len(found := self.free + np.flatnonzero(self.check[self.free : reach] < 0)) < count:
            reach = self.free + 2 * (reach - self.free)
            self._reserve(reach)
        self.free = int(found[0])
        return found[:count]

    def _add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Place the children ``codes`` of ``parents``, which come in order."""
        family = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(family, append=len(parents))
        for at, size in sorted(zip(family[sizes > 1].tolist(), sizes[sizes > 1].tolist()), key=lambda x: -x[1]):
            mine = codes[at : at + size]
            places = self._free(TRIES) - mine[0]
            self._reserve(int(places[-1] + mine[-1]) + 1)
            fits = np.flatnonzero((self.check[places[:, None] + mine] < 0).all(axis=1)) if size < TRIES else []
            if len(fits):
                base = places[fits[0]]
            else:
                base = np.flatnonzero(self.check >= 0)[-1] + 1 - mine[0]
                self._reserve(int(base + mine[-1]) + 1)
            self.base[parents[at]] = base
            self.check[base + mine] = parents[at]
        alone = family[sizes == 1]
        if len(alone):
            places = self._free(len(alone))
            self.base[parents[alone]] = places - codes[alone]
            self.check[places] = parents[alone]

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each depth from 0, the sequences that reach it and the node each is at."""
        rows, nodes, depth = np.arange(len(self.starts)), np.zeros(len(self.starts), np.int64), 0
        while len(rows):
            yield depth, rows, nodes
            on = self.lengths[rows] > depth
            rows, above = rows[on], nodes[on]
            nodes = self.base[above] + self.codes[self.starts[rows] + depth]
            assert (self.check[nodes] == above).all()
            depth += 1


FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
NODE = pa.schema([(c, pa.int64()) for c in FIGURES] + [("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())])
NODE_COLUMNS = f"{' long, '.join(FIGURES)} long, ends_sha256 string, node binary, parent binary"


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each beginning of a path, from the empty one on."""
    digest, keys = hashlib.sha256(), [hashlib.sha256().digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard's sequences.

    Rows without members are the nearest sequences of the shards before and after. What the
    one before has too is counted there, so sums over shards count each node once. Nodes on
    either path may be shared with other shards: they carry a digest of their turns, by which
    their figures are merged, and their children carry it instead of the parent's conversation.
    """
    shard = shard.sort_by("path")
    paths, members = shard.column("path").to_pylist(), shard.column("n").to_numpy()
    lengths = np.array([len(p) // TURN_BYTES for p in paths])
    starts = np.cumsum(lengths) - lengths
    codes = np.unique(np.frombuffer(b"".join(paths), f"S{TURN_BYTES}"), return_inverse=True)[1].astype(np.int64)
    sizes = np.array([x for row in shard.column("sizes").to_pylist() for x in row], np.int64)
    until = np.append(0, np.cumsum(sizes))  # bytes before each turn
    first, digests = shard.column("first").to_numpy(), shard.column("ends").to_pylist()
    trie = DoubleArray(codes, starts, lengths)

    count = len(trie.check)
    n, saved, text, depths, children, leaves = (np.zeros(count, np.int64) for _ in range(6))
    least, inherited = np.full(count, np.iinfo(np.int64).max), np.zeros(count, bool)
    ends: dict[int, str] = {}
    border: dict[int, bytes] = {}
    keys = {i: prefix_keys(paths[i]) for i in np.flatnonzero(members == 0).tolist()}
    levels = []
    for depth, rows, nodes in trie.walk():
        levels.append(np.unique(nodes))
        depths[nodes] = depth
        at = starts[rows] + max(0, depth - 1)
        # Each member reads the node's own text and all that follows.
        np.add.at(saved, nodes, members[rows] * (until[starts[rows] + lengths[rows]] - until[at]))
        np.add.at(n, nodes, members[rows])
        real = members[rows] > 0
        np.minimum.at(least, nodes[real], first[rows[real]])
        if depth:
            text[nodes[real]] = sizes[at[real]]
        for row, node in zip(rows[~real].tolist(), nodes[~real].tolist()):
            border[node] = keys[row][depth]
            inherited[node] |= row == 0
        done = real & (lengths[rows] == depth)
        ends.update(zip(nodes[done].tolist(), (digests[r] for r in rows[done].tolist())))

    own = (n > 0) & ~inherited
    leaves[own] = 1
    leaves[trie.check[np.concatenate(levels)[1:]]] = 0  # all nodes but the root have a parent
    text *= own
    for nodes in reversed(levels[1:]):  # from the deepest nodes up
        above = trie.check[nodes]
        np.add.at(children, above, own[nodes])
        np.add.at(leaves, above, leaves[nodes])
        np.add.at(text, above, text[nodes])

    found = np.concatenate(levels)
    found = found[n[found] > 0]
    above = trie.check[found]
    shared = [border.get(a) if node else None for node, a in zip(found.tolist(), above.tolist())]
    unknown = np.array([s is not None for s in shared]) | (found == 0)
    columns = [
        pa.array(least[found]), pa.array(depths[found]), pa.array(least[above], mask=unknown), pa.array(n[found]),
        pa.array(children[found]), pa.array(leaves[found]), pa.array(saved[found] - text[found]),
        pa.array([ends.get(node) for node in found.tolist()], pa.string()),
        pa.array([border.get(node) for node in found.tolist()], pa.binary()), pa.array(shared, pa.binary()),
    ]
    return pa.Table.from_arrays(columns, schema=NODE)


def distinct_sequences(paths: DataFrame, shards: int) -> DataFrame:
    """Each distinct path once, in ``shards`` ranges of their order: its members' number ``n``, smallest
    key ``first`` and the digest ``ends`` of their keys in order, joined by commas."""
    part = F.floor(F.col("key") / KEY_RANGE).alias("part")
    keys = F.array_join(F.transform(F.sort_array(F.collect_list("key")), lambda k: k.cast("string")), ",")
    parts = paths.groupBy("path", part).agg(
        keys.alias("keys"), F.count(F.lit(1)).alias("n"), F.min("key").alias("first"), F.first("sizes").alias("sizes")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row = hasher = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                keys = row.pop("keys").encode()
                if open_row and open_row["path"] == row["path"]:
                    hasher.update(b"," + keys)
                    open_row["n"] += row["n"]
                    continue
                if open_row:
                    done.append(open_row | {"ends": hasher.hexdigest()})
                open_row, hasher = row, hashlib.sha256(keys)
            yield pa.RecordBatch.from_pylist(done, SEQUENCE)
        if open_row:
            yield pa.RecordBatch.from_pylist([open_row | {"ends": hasher.hexdigest()}], SEQUENCE)

    ordered = parts.repartitionByRange(shards, "path").sortWithinPartitions("path", "part").drop("part")
    return ordered.mapInArrow(digest, "path binary, sizes array<int>, n long, first long, ends string")


SEQUENCE = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])


def prefix_nodes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """A row for every distinct beginning of conversations, from the empty one (depth 0) on.

    ``conversations`` has an integer key and an array of turns (structs of ``role`` and ``text``;
    nulls are empty). A node's members are the conversations that start with its turns:
    ``conv_id`` is their smallest key, ``n_convs`` their number and ``ends_sha256`` the SHA-256 of
    the keys of those that end there, ascending, joined by commas. ``parent_conv_id`` is the
    parent's ``conv_id``. ``n_children`` counts children; ``n_leaves`` the childless nodes below, or the
    node itself if it has none. ``saved_bytes`` adds up, over the node and all below, the last turn's UTF-8 bytes for
    every member but one.

    Conversations without turns belong to the root. Rows with a null key are left out; rows
    with equal keys are members each. Without rows there is no root either.
    """
    spark, store = conversations.sparkSession, run_dir(conversations.sparkSession, "turn-tries")
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    said = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))

    def code(t):
        return F.substring(F.sha2(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * TURN_BYTES)

    conversations.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"),
        F.unhex(F.array_join(F.transform(said, code), "")).alias("path"),
        F.transform(said, lambda t: F.octet_length(text(t))).alias("sizes"),
    ).write.parquet(f"{store}/paths")
    paths = spark.read.parquet(f"{store}/paths")
    total = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS + 1)
    distinct_sequences(paths, shards).withColumn("shard", F.spark_partition_id()).write.parquet(f"{store}/sequences")

    sequences = spark.read.parquet(f"{store}/sequences")
    order = Window.orderBy("shard")  # one row for each shard
    ranges = sequences.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    near = ranges.select("shard", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("near"))
    near = near.select("shard", F.explode("near").alias("path")).filter("path IS NOT NULL")
    lengths = F.array_repeat(F.lit(0), (F.octet_length("path") / TURN_BYTES).cast("int"))
    near = near.select("path", lengths.alias("sizes"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("first"), F.lit("").alias("ends"), "shard")
    both = sequences.unionByName(near)
    both.groupBy("shard").applyInArrow(shard_nodes, NODE_COLUMNS).write.parquet(f"{store}/nodes")

    nodes = spark.read.parquet(f"{store}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    same = [F.max(c).alias(c) for c in ("depth", "ends_sha256", "parent", "parent_conv_id")]
    merged = nodes.filter("node IS NOT NULL").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *same, *sums)
    merged.write.parquet(f"{store}/shared")
    shared = spark.read.parquet(f"{store}/shared")
    all_nodes = nodes.filter("node IS NULL").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    known = all_nodes.filter("parent IS NULL")
    joined = all_nodes.filter("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("_above")).drop("_above")
    return known.unionByName(joined).select(*FIGURES, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
