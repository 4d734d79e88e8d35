"""Token ids, packed files and training sequences against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gantry.llm import bpe, packing, token_files
from gantry.llm.tokens import library_encoder, tokenizer_file
from gantry.session import run_dir

#: Made-up texts: mixed scripts, combining marks, special tokens spelled out, odd white space.
ODD = [None, "", "   ", "\n", "Ann's <|endoftext|> x<|startoftext|>", "É é İΣς 中文 ﬁ 👍🏽", "a\x1cb\x85c", "aaaaaaa" * 900, "12 34,5!?", "same", "same"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "abcdeth ETthe'sré12 ,.!İΣ中\t\n<|>/w"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(300)] + ["word " * 9000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


def expected(library, texts):
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_and_decoding_equal_the_library(spark, texts, library):
    docs = bpe.decode(bpe.encode(frame(spark, texts), tokenizer_file()), tokenizer_file())
    rows = sorted(docs.collect())
    assert [r.ids for r in rows] == expected(library, texts)
    assert [r.decoded for r in rows] == [library.decode(r.ids, skip_special_tokens=False) for r in rows]


def test_compatible_pairs_are_those_that_stay_apart(library):
    codec = bpe.codec(tokenizer_file())[0]
    rng = random.Random(1)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    assert codec.encode_words(words) == codec.merge_words([w + bpe.END for w in words])


def test_merging_looks_only_at_pairs_that_changed(monkeypatch):
    codec = bpe.codec(tokenizer_file())[0]
    seen, find = [], codec._find
    monkeypatch.setattr(codec, "_find", lambda a, b: seen.append(len(a)) or find(a, b))
    word = "internationalisations"
    tokens = codec.merge_words([word + bpe.END])[0]
    assert sum(seen) <= len(word) + 2 * (len(word) - len(tokens))


def test_groups_are_encoded_in_small_slices(library):
    text = "so many words " * 10_000
    slices = list(library_encoder(tokenizer_file()).encode(pa.array([text] * 40), packing.SLICE_BYTES))
    assert max(len(ends) for _, ends in slices) * len(text) <= packing.SLICE_BYTES + len(text)
    assert np.concatenate([ids for ids, _ in slices]).tolist() == expected(library, [text])[0] * 40


def test_token_files_give_back_every_id(spark, texts, library):
    path = run_dir(spark, "test-files")
    token_files.write_token_files(frame(spark, texts), path, tokenizer_file())
    rows = sorted(token_files.read_documents(spark, path).collect())
    want = [ids + [1] for ids in expected(library, texts)]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    every = [i for ids in want for i in ids]
    assert token_files.read_range(spark, path, 17, 9000).tolist() == every[17:9000]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_packing_bits_is_reversible(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 501).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == (501 * bits + 7) // 8
    assert (token_files.unpack(packed, bits, 3, 77) == ids[3:77]).all()


def test_sequences_hold_every_id_once_without_gaps(spark, texts, library):
    rows = packing.pack_sequences(frame(spark, texts), tokenizer_file(), length=64).collect()
    want = [ids + [1] for ids in expected(library, texts)]
    got: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [got[i] for i in range(len(want))] == want
    end: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64
    assert sum(end.values()) > 0.95 * 64 * len(end)


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(2).integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    used: list[int] = []
    for item in np.argsort(-sizes, kind="stable"):
        at = next((i for i, u in enumerate(used) if u + sizes[item] <= 100), len(used))
        used += [0] if at == len(used) else []
        assert (bins[item], offsets[item]) == (at, used[at])
        used[at] += sizes[item]


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).filter("doc_id < 0")
    assert bpe.encode(empty, tokenizer_file()).count() == 0
    assert packing.pack_sequences(empty, tokenizer_file()).count() == 0
    path = run_dir(spark, "test-files")
    token_files.write_token_files(empty, path, tokenizer_file())
    assert token_files.read_documents(spark, path).count() == 0
