"""Byte-pair encoding by speculation, and decoding.

A word is first cut greedily into the longest vocabulary entries. That proposal is
the true encoding exactly if every adjacent pair of its tokens is compatible: no
merge across their border would have come before the merges that built them. All
pairs of a batch are tested together with array operations; only words that fail
are merged step by step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.tokens import TextEncoder, WordSplitter

#: Stands for the end-of-word suffix, so that it counts as one character.
END = "￿"
NEVER = np.iinfo(np.int64).max
#: Characters by which the vocabulary entries that may come next are looked up.
PREFIX = 4

_codecs: dict[str, "SpeculativeBpe"] = {}


class SpeculativeBpe:
    """Vocabulary, merges and the compatibility test of one BPE file of the tokenizers library."""

    def __init__(self, path: str):
        self.splitter = WordSplitter(path)
        spec, added = self.splitter.spec, self.splitter.added
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        names = spec["model"]["vocab"]
        size = max([*names.values(), *added.values()]) + 1
        self.names = np.full(size, "", dtype=object)
        for name, i in [*names.items(), *added.items()]:
            self.names[i] = name
        self.ids = {self._marked(name): i for name, i in names.items()}
        #: How long the entries are that may start a text, longest first, by its first characters.
        self.lengths: dict[str, list[int]] = {}
        for start in {name[:n] for name in self.ids for n in range(1, PREFIX + 1)}:
            self.lengths[start] = [n for n in range(min(len(start), PREFIX - 1), 0, -1) if start[:n] in self.ids]
        for name in sorted(self.ids, key=len):
            if len(name) >= PREFIX and self.lengths[name[:PREFIX]][:1] != [len(name)]:
                self.lengths[name[:PREFIX]].insert(0, len(name))

        merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)  # rank of the merge that makes a token; -1: a single character
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            x, y, whole = names[a], names[b], names[a + b]
            merges[x, y] = rank, whole
            self.left[whole], self.right[whole], self.made[whole] = x, y, rank
        pairs = np.array([(x << 32) | y for x, y in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pair_keys = pairs[order]
        self.pair_ranks, self.pair_wholes = np.array(list(merges.values()), dtype=np.int64)[order].T

        # A token may be proposed only if its own characters merge into it.
        merged = np.flatnonzero(self.made >= 0)
        sound = np.ones(size, dtype=bool)
        sound[merged] = self.compatible(self.left[merged], self.right[merged], joined=True)
        for token in merged[np.argsort(self.made[merged])]:
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        self.sound = sound

    def _marked(self, name: str) -> str:
        return name[: -len(self.suffix)] + END if self.suffix and name.endswith(self.suffix) else name

    def _find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (NEVER if there is none), and its place in the pair arrays."""
        keys = (a << 32) | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER), at

    def compatible(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether each token of ``a`` stays beside its partner of ``b`` unmerged.

        The merges of both are undone, latest first. At each step the two pieces that
        meet at the border must not have a merge of their own that was due before the
        next merge of either piece. ``joined``: the merge of the pair itself is allowed.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        ok, live = np.ones(len(a), dtype=bool), np.arange(len(a))
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        first = joined
        while len(live):
            rank, _ = self._find(a, b)
            if not first:
                # Of equal merges the left one comes first.
                ok[live[(rank < next_a) & (rank <= next_b) & (rank != NEVER)]] = False
            first = False
            go = ok[live] & ((self.made[a] >= 0) | (self.made[b] >= 0))
            live, a, b, next_a, next_b = live[go], a[go], b[go], next_a[go], next_b[go]
            undo_a = self.made[a] > self.made[b]
            next_a = np.where(undo_a, self.made[a], next_a)
            next_b = np.where(undo_a, next_b, self.made[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return ok

    def _propose(self, word: str) -> list[int]:
        """Longest entries from left to right; nothing if the rest of the word matches none."""
        out, at, size, ids, lengths = [], 0, len(word), self.ids, self.lengths
        while at < size:
            start = word[at : at + PREFIX]
            while start not in lengths:
                start = start[:-1]
                if not start:
                    return []
            for length in lengths[start]:
                token = ids.get(word[at : at + length])  # near the end, the rest of the word
                if token is not None:
                    break
            else:
                return []
            out.append(token)
            at += length
        return out

    def _merges_after(self, tokens: np.ndarray, owner: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and outcome of the merge of the token at each place with the next one of its word."""
        after = np.minimum(places + 1, len(tokens) - 1)
        rank, at = self._find(tokens[places], tokens[after])
        rank[(owner[places] != owner[after]) | (after == places)] = NEVER
        return rank, self.pair_wholes[at]

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """Exact encodings: in every word its earliest merge, at all places, until none is left."""
        parts = [[*w[:-2], w[-2:]] if self.suffix else [*w] for w in words]
        tokens = np.array([self.ids[p] for word in parts for p in word], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, whole = self._merges_after(tokens, owner, np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(tokens)))
            earliest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = earliest == NEVER
            done.append((owner[over], tokens[over]))
            merge = (rank == earliest) & ~over
            # In a run such as "aaa" the pairs overlap; every second one merges, from the left.
            if (merge[1:] & merge[:-1]).any():
                place = np.arange(len(tokens))
                merge &= (place - np.maximum.accumulate(np.where(merge, 0, place + 1))) % 2 == 0
            tokens[merge] = whole[merge]
            keep = ~over
            keep[1:] &= ~merge[:-1]
            tokens, owner, rank, whole, merge = tokens[keep], owner[keep], rank[keep], whole[keep], merge[keep]
            # Only the pairs that a new token stands in are others than before.
            merge[:-1] |= merge[1:]
            changed = np.flatnonzero(merge)
            rank[changed], whole[changed] = self._merges_after(tokens, owner, changed)
        owner, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        ids = tokens[order].tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of pre-tokenized words; all their token pairs are tested together."""
        words = [w + END if self.suffix else w for w in words]
        proposed = [self._propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        tokens = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        failed = sizes == 0
        failed[owner[~self.sound[tokens]]] = True
        inner = owner[1:] == owner[:-1]
        pairs, of = np.unique((tokens[:-1][inner] << 32) | tokens[1:][inner], return_inverse=True)
        ok = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failed[owner[:-1][inner][~ok[of]]] = True
        again = np.flatnonzero(failed)
        if len(again):
            for i, exact in zip(again, self.merge_words([words[i] for i in again])):
                proposed[i] = exact
        return proposed

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own spelling, with blanks between, as a file without a decoder asks for."""
        return " ".join(self.names[ids])


def codec(path: str) -> tuple[SpeculativeBpe, TextEncoder]:
    """This worker's codec of the file at ``path``."""
    if path not in _codecs:
        bpe = SpeculativeBpe(path)
        _codecs[path] = bpe, TextEncoder(bpe.splitter, bpe.encode_words)
    return _codecs[path]


def id_lists(encoder: TextEncoder, texts: pa.Array) -> pa.Array:
    """The ids of each text as one array of lists."""
    parts = [
        pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view("<i4")))
        for ids, ends in encoder.encode(texts)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array column ``ids``.

    The ids equal those of the tokenizers library without special tokens, truncation or
    padding. Null and empty texts, and texts of blanks alone, get an empty array; rows,
    repeated ones too, stay as they are, and an existing column ``ids`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return id_lists(codec(tokenizer)[1], texts)

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for, special tokens included; null or empty ids give ''."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        bpe = codec(tokenizer)[0]
        return pa.array([bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())

    return df.withColumn(decoded, text_of(F.col(ids)))
