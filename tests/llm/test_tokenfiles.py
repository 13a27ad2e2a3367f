"""Token files: exact round trips, and ids against the tokenizers library, on texts that the tests make up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from grenzwerk.llm import tokenfiles as T


def made_up_texts(n=120):
    rng = random.Random(5)
    odd = [None, "", " \t\n\x0b\x0c\r", "It's WE'LL 'tis n't", "a" * 40_000, "漢字かな" * 2000, "<|endoftext|> a<|startoftext|>b < |endoftext|>", "é ́x İΣ ΑΣ. ß a b\x85c\x1cd", "👍🏽👩‍👩‍👧 ''''", "# ! \" 2 22 222", "\x00 �", "same", "same"]
    alphabet = "abcXYZéßñ漢'. ,-_019\n\t ́‍😀"
    return odd + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 300))) for _ in range(n)]


def expected_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("share", [T.SHARE, 5000])
def test_files_hold_the_library_s_ids(spark, scratch, monkeypatch, share):
    monkeypatch.setattr(T, "SHARE", share)
    texts = made_up_texts()
    keys = [None, -5, 7, 7, *range(1000, 1000 + len(texts) - 4)]
    order = list(zip(keys, texts, expected_ids(texts)))
    random.Random(1).shuffle(order)
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t, _ in order], "doc_id long, text string, size string, row int")
    files = T.write_token_files(docs, f"{scratch}/files")
    got = T.read_token_files(files, with_ids=True).collect()
    assert sorted((r.doc_id is not None, r.doc_id, tuple(r.ids)) for r in got) == sorted((k is not None, k, tuple(ids)) for k, _, ids in order)
    start = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == start and r.n_tokens == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == sorted(keys, key=lambda k: (k is not None, k))


@pytest.mark.parametrize("n", [1, 511, 512, 513, T.STRETCH, 2 * T.STRETCH + 77, T.BLOCK])
def test_blocks_are_read_from_any_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 50_000).astype(np.uint32)
    freq = T.frequencies(np.bincount(ids))
    assert freq.sum() == 1 << T.SCALE
    stream, marks = T.encode_block(ids, freq)
    slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    for i, (at, states) in reversed(list(enumerate(marks))):
        part = ids[i * T.STRETCH : (i + 1) * T.STRETCH]
        assert (T.decode_stretch(stream[at:], states, len(part), freq, slots) == part).all()
    if n > 10_000:
        share = np.bincount(ids)[ids] / n
        assert 32 * len(stream) < 1.03 * -np.log2(share).sum() + 64 * T.LANES


def test_fast_way_gives_the_same_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = T.WordEncoder(file.read(), 2)
    library, rng = encoder.tokenizer, random.Random(9)
    known = [library.decode([i]).strip() for i in range(0, 49_406, 7)]
    words = [w for t in known for w in t.split()] + ["".join(rng.choices("aeinrstßéñжяあ", k=rng.randint(1, 25))) for _ in range(20_000)]
    words = [w + rng.choice(["", "", ",", ".", "?!"]) for w in words] + ["ΑΣ", "İi", "ﬁn", "e\u0301a", "ǅ", "ªº", "a" * 150]
    for w in words:
        assert encoder.word(w) == library.encode(w, add_special_tokens=False).ids, w


def test_damage_is_noticed(spark, scratch):
    docs = spark.createDataFrame([(1, " ".join(made_up_texts(500)[8:]))], "doc_id long, text string")
    path = T.write_token_files(docs, f"{scratch}/files").first().path
    with open(path, "r+b") as file:
        file.seek(40)
        file.write(b"\xff\x00\xff")
    with pytest.raises(ValueError):
        T.TokenFile(path).read(0, 5000)


def test_no_documents(spark, scratch):
    files = T.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/files")
    assert T.read_token_files(files).collect() == []
