"""Token ids of whole texts, looked up word by word.

No token reaches over a blank or a line feed in the tokenizers used here, so a text's
ids are the ids of its blank-separated chunks, one after the other. A slice of texts is cut
into its distinct chunks and those into words as whole Arrow arrays; each Python worker keeps
the ids of words it has met and gives only new ones to the tokenizer.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_FILE = "word_bpe_49k.json"

#: Words that a worker remembers before it starts afresh (about 80 MB).
REMEMBERED = 400_000
#: The same around the library's model, which is fast on new words, beside whatever else the worker keeps.
REMEMBERED_BY_LIBRARY = 200_000
#: Longer words seldom repeat and are encoded each time.
LONGEST_REMEMBERED = 64
#: Texts encoded at a time, in bytes; a longer text comes alone.
SLICE_BYTES = 6_000_000

_workers: dict[str, "TextEncoder"] = {}


def tokenizer_file(folder: str | None = None, name: str = DEFAULT_FILE) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts through ``encode_words``, which turns a list of words into lists of ids."""

    def __init__(self, splitter: "WordSplitter", encode_words: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED):
        self.splitter, self.encode_words, self.remembered = splitter, encode_words, remembered
        # What stands between two blanks has no ids; added tokens have one.
        self.fixed = {"": b""} | {name: array("I", [i]).tobytes() for name, i in splitter.added.items()}
        self.known = dict(self.fixed)

    def encode(self, texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slices of the texts, in order: all their ids, and where each text's ids end.

        A null text has no ids. Smaller slices need less memory at a time.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        slices = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield self._encode_slice(texts.slice(start, end - start))

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pc.dictionary_encode(chunks.flatten())
        words, of_word, n_words = self.splitter.split(coded.dictionary)
        ids, sizes = gather(*self._lookup(words), of_word)
        until = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(n_words))]  # ids before each chunk
        ids, sizes = gather(ids, np.diff(until), coded.indices.to_numpy())
        return ids, np.cumsum(sizes)[np.cumsum(pc.list_value_length(chunks).to_numpy()) - 1]

    def _lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        if len(self.known) > self.remembered:
            self.known = dict(self.fixed)
        known = self.known
        new = [w for w in words if w not in known]
        known.update(zip(new, (array("I", ids).tobytes() for ids in self.encode_words(new))))
        found = [known[w] for w in words]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4


def strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def gather(ids: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with the given sizes, in the order of the numbers ``wanted``, and their sizes."""
    starts, own = (np.cumsum(sizes) - sizes)[wanted], sizes[wanted]
    ends = np.cumsum(own)
    return ids[np.repeat(starts - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)], own


class WordSplitter:
    """Normalises chunks and cuts them into byte-level words as one tokenizer file does.

    Chunks of ASCII and western European letters are cut all at once with the file's own
    pattern; all others go through the library's normaliser and pre-tokenizer. Added tokens
    that a chunk spells out are words of their own.
    """

    #: Characters that a file's normaliser can only change by lower-casing them.
    PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.added = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        steps = (self.spec["normalizer"] or {}).get("normalizers", [])
        cuts = (self.spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.pattern = None
        if {s["type"] for s in steps} == {"NFC", "Replace", "Lowercase"} and [c["type"] for c in cuts] == ["Split", "ByteLevel"]:
            self.pattern = f"({cuts[0]['pattern']['Regex']})"
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def split(self, chunks: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct words; the number of each chunk's words among them, in order; and each chunk's count."""
        plain = np.zeros(len(chunks), bool)
        if self.pattern:
            plain = pc.match_substring_regex(chunks, self.PLAIN).to_numpy(zero_copy_only=False)
            for name in self.added:
                plain &= ~pc.match_substring(chunks, name).to_numpy(zero_copy_only=False)
        lower = pc.utf8_lower(chunks.filter(pa.array(plain)))
        mixed = pc.invert(pc.utf8_is_alpha(lower))  # letters alone are one word
        spaced = pc.replace_substring_regex(lower.filter(mixed), self.pattern, "\\1 ") if self.pattern else lower
        cut = pc.split_pattern(pc.utf8_rtrim(pc.replace_with_mask(lower, mixed, spaced), " "), " ")
        coded = pc.dictionary_encode(cut.flatten())
        words = [w if w.isascii() else w.translate(self.bytes) for w in strings(coded.dictionary)]
        other = [self.split_one(c) for c in strings(chunks.filter(pa.array(~plain)))]
        numbers = {w: len(words) + i for i, w in enumerate(dict.fromkeys(w for found in other for w in found))}
        counts = np.zeros(len(chunks), np.int64)
        counts[plain], counts[~plain] = pc.list_value_length(cut).to_numpy(), [len(found) for found in other]
        of_word, mine = np.zeros(counts.sum(), np.int64), np.repeat(plain, counts)
        of_word[mine], of_word[~mine] = coded.indices.to_numpy(), [numbers[w] for found in other for w in found]
        return [*words, *numbers], of_word, counts

    def split_one(self, chunk: str) -> list[str]:
        for name in self.added:
            if name in chunk:
                before, _, after = chunk.partition(name)
                return [*self.split_one(before), name, *self.split_one(after)]
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))]


def library_encoder(path: str) -> TextEncoder:
    """This worker's encoder around the BPE model of the tokenizers library, without special
    tokens, truncation or padding."""
    if path not in _workers:
        splitter = WordSplitter(path)
        model = splitter.library.model

        def encode_words(words: list[str]) -> list[list[int]]:
            return [[t.id for t in model.tokenize(w)] for w in words]

        _workers[path] = TextEncoder(splitter, encode_words, REMEMBERED_BY_LIBRARY)
    return _workers[path]
