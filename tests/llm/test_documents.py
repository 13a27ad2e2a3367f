"""Operators over documents, against plain Python on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from grenzwerk.llm import language, licenses, mixture, neardup, packing, passages, quality, tokencount

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, signals string, mix string, key string"


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def prose(seed, n):
    """Invented words, so that two seeds share no passage."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "er", "st", "ou", "li", "ka", "mo"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def frame(spark, texts, ids=None, sources=None, langs=None):
    """A table of documents whose other columns clash with names that operators use."""
    n = len(texts)
    rows = zip(ids or range(n), texts, langs or [None] * n, sources or ["s"] * n)
    return spark.createDataFrame([(i, t, g, s, None, "x", "x", "x") for i, t, g, s in rows], SCHEMA)


def odd_texts():
    long = prose(1, 4000)
    return [None, "", " \t\n\x0b", "one", "One", "two words", "two words", "naïve ñandú 漢字 👍🏽 ¿qué?", long, long, long + " more", "a" * 5000, "1 2 3 4\n\n1 2 3 4\n#", "x y z \x85"]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, odd_texts(), ids=[None, 1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 11, 12, 13])


def brute_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups(spark, width):
    rng = random.Random(4)
    texts = [None, "", "one", "One", "two words", "a b c d", "A b C d"]
    for seed in range(12):
        base = words(prose(seed, 150))
        for edits in (0, 0, 1, 3, 6, 9, 14):
            new = list(base)
            for _ in range(edits):
                new[rng.randrange(len(new))] = "edit" + str(rng.random())
            texts.append(" ".join(new))
    got = {r[0]: (r[1], r[2]) for r in neardup.near_duplicate_groups(frame(spark, texts), width, 80).collect()}
    assert got == brute_groups(texts, width, 80)


def test_near_duplicates_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 8)
    base = words(prose(3, 120))
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(50)]
    assert {r.component_id for r in neardup.near_duplicate_groups(frame(spark, texts), 2, 80).collect()} == {0}


@pytest.mark.parametrize("block", [2, 1024])
def test_candidates_whose_leader_is_unlike_them(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", block)
    # All share bucket 0, which class 1 leads; made-up sketches make 2 to 5 near, and 6 unlike all.
    sketches = {1: 0, 2: -1, 3: -1, 4: -2, 5: -1, 6: 0x5555555555555555}
    rows = [(c, [0], [s] * neardup.SKETCH_WORDS) for c, s in sketches.items()]
    near = neardup._candidates(spark.createDataFrame(rows, "cls long, bands array<long>, sketch array<long>")).collect()
    linked = {2}
    for _ in near:
        linked |= {c for r in near if linked & set(r) for c in r}
    assert linked == {2, 3, 4, 5} and all(set(r) <= linked for r in near)


def test_near_duplicates_of_odd_rows(odd):
    got = {(r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicate_groups(odd, 2, 80).collect()}
    assert {(None, None, True), (1, 1, True), (3, 3, True), (4, 3, False), (5, 5, True), (9, 8, False), (10, 8, False)} <= got


def test_quality_counts(odd, spark):
    texts = odd_texts() + ["a b c a b c a b c d\na b c\na b c", "x y x y x y"]
    got = quality.quality_rules(frame(spark, texts)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for text, row in zip(texts, got):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        seen, again = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i : i + 3])] > 1:
                again |= {i, i + 1, i + 2}
        s = row.signals
        expected = len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == expected
        assert row.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def test_quality_runs_no_python(odd):
    plan = quality.quality_rules(odd)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def filled(sizes, weights, share, most):
    """Targets by dealing out again what is too much, until nothing is."""
    target, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s] + 1e-9}
        if not full:
            return target | {s: left * weights[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left, open_ = left - sum(most * sizes[s] for s in full), open_ - full
    return target


def test_mixture_targets(spark):
    rng = random.Random(8)
    sources = [rng.choice(["a", "b", "b", "b", "é", "z", None]) for _ in range(600)]
    texts = [prose(i, rng.randint(0, 60)) for i in range(600)]
    docs = frame(spark, texts, sources=sources)
    rows = mixture.mixing_plan(docs).collect()
    sizes = Counter()
    for t, s in zip(texts, sources):
        sizes[s] += len(words(t))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2.0)
    taken = defaultdict(int)
    for r in rows:
        assert r.mix.size == len(words(r.text)) and r.mix.copies <= 2
        assert r.mix.target == pytest.approx(expected[r.source])
        taken[r.source] += r.mix.copies * r.mix.size
    assert all(abs(taken[s] - expected[s]) < 0.15 * sizes[s] + 100 for s in sizes)
    mixed = mixture.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.mix.copies for r in rows)


def test_token_counts(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        scores = tokencount.piece_scores(file.read())
    low, longest = min(scores.values()) - 10, max(map(len, scores))

    def best(word):
        word = tokencount.MARK + word
        state = [(0.0, 0)]
        for i in range(1, len(word) + 1):
            now = state[i - 1][0] + low, state[i - 1][1] + 1
            for size in range(1, min(longest, i) + 1):
                score = scores.get(word[i - size : i])
                if score is not None and state[i - size][0] + score >= now[0]:
                    now = state[i - size][0] + score, state[i - size][1] + 1
            state.append(now)
        return state[-1][1]

    got = tokencount.token_counts(odd).collect()
    expected = Counter((i, len(words(t)), sum(map(best, (t or "").encode().split()))) for i, t in zip([r.doc_id for r in odd.collect()], odd_texts()))
    assert Counter(map(tuple, got)) == expected


def test_tokens_of_long_words(monkeypatch):
    """Words without spaces are counted alike on both ways, over borders of stretches too."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = tokencount._lookup(file.read())
    rng = np.random.default_rng(3)
    made = [prose(k, 150).replace(" ", "") for k in range(3)] + ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 300))), "aaaa" * 200, "+/9" * 200]
    data = "".join(made).encode()
    ends = np.cumsum([len(t.encode()) for t in made])
    spans = np.frombuffer(data, np.uint8), np.append(0, ends[:-1]), ends, table
    monkeypatch.setattr(tokencount, "LONG", 10**9)
    whole = tokencount.trie_counts(*spans).tolist()
    monkeypatch.setattr(tokencount, "LONG", 512)
    for stretch in (1 << 20, 100, 7):
        monkeypatch.setattr(tokencount, "STRETCH", stretch)
        assert tokencount.trie_counts(*spans).tolist() == whole


def test_packing(spark):
    texts = odd_texts() + [prose(i, 7 * i) for i in range(120)]
    rows = packing.pack(packing.token_pieces(frame(spark, texts))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, own = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], sorted(pieces[i])
        assert [x for p in own for x in p[3]] == ids
        assert all(p[2] == 1024 for p in own[1:]) and [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own[:-1]])]
        assert all(p[4] == zlib.crc32(np.array(p[3], "<u4").tobytes()) for p in own)
    for own in sequences.values():
        assert reduce(lambda end, p: end + p[1] if p[0] == end else -(10**9), sorted(own), 0) in range(1, 1025)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_packing_ends_when_the_bound_is_met(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(packing, "cut_lineage", lambda df, cut=packing.cut_lineage: stored.append(1) or cut(df))
    packed = packing.pack(spark.createDataFrame([(600,)] * 3, "length long"))
    # The rows and their first packing: three sequences are needed, though two would hold as many tokens.
    assert len(stored) == 2 and packed.select("sequence_id").distinct().count() == 3


def test_tokens_of_special_names_and_long_blanks(spark):
    texts = ["one <|endoftext|> two", "a" + " " * 1_000_000 + "b", "<|endoftext|>" * 2, "<|endoftext"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for r in packing.token_pieces(frame(spark, texts)).orderBy("doc_id", "piece").collect():
        ids[r.doc_id] += r.ids
    assert all(ids[i] == tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts))


def test_sequence_bound_is_never_above_the_packing():
    rng = np.random.default_rng(2)
    for high in (100, 500, 1024):
        for n in (0, 1, 7, 300):
            sizes = rng.integers(1, high + 1, n)
            sequence, _, free = packing.best_fit(sizes, 1024)
            assert packing.least_sequences(sizes, 1024) <= len(free) <= n and (free >= 0).all()
    assert packing.least_sequences(np.array([600, 600, 600]), 1024) == 3


def test_repeated_passages(spark):
    passage = prose(99, 70)
    texts = [prose(1, 90) + " " + passage + " " + prose(2, 40), prose(3, 200), passage + "\n" + prose(4, 50), prose(5, 33) + " inserted " + passage, None, "", prose(3, 200), "of the and"]
    docs = frame(spark, texts)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_key) for r in found} == {(2, 0), (3, 0), (6, 1)}
    for r in found:
        assert texts[r.doc_id][r.start : r.stop].strip() in texts[r.first_key]
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert set(left) == {0, 1, 2, 3, 4, 5, 7} and all(left[i] == texts[i] for i in (0, 1, 4, 5, 7))
    assert prose(4, 50) in left[2] and prose(5, 33) in left[3] and len(words(left[2])) < 75
    assert passages.drop_repeated_passages(docs).columns == docs.columns


def test_passages_that_repeat_one_line(spark):
    texts = []
    for i in range(30):
        line = (prose(500 + i, 5) + "\n") * 14
        texts += [prose(3 * i, 40) + "\n" + line + prose(3 * i + 1, 40), prose(3 * i + 2, 40) + "\n" + line * 2]
    found = {(r.doc_id, r.first_key) for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(2 * i + 1, 2 * i) for i in range(30)}


def test_pieces_of_many_documents_are_no_passage(spark):
    whole = prose(7, 150)
    starts = sorted({r.start for r in passages.unpacked(passages.text_chunks(frame(spark, [whole]))).collect()})
    # Each earlier text has one chunk, and before it just the bytes that decide on the cut.
    texts = [prose(100 + i, 20) + " " + whole[max(0, a - 1 - passages.WINDOW) : b] + prose(200 + i, 20) for i, (a, b) in enumerate(zip(starts, starts[1:]))]
    assert passages.repeated_passages(frame(spark, [*texts, whole])).count() == 0
    assert passages.repeated_passages(frame(spark, [*texts, whole, whole])).count() == 1


def test_passages_of_odd_rows(odd):
    assert {r.doc_id for r in passages.repeated_passages(odd).collect()} == {9, 10}
    assert passages.drop_repeated_passages(odd).filter("doc_id is null").count() == 1


def test_languages_learn_from_labels(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).withColumn("held", F.col("doc_id") % 4 == 2)
    network = language.fit_language_model(docs.filter("not held"))
    told = language.identify_language(docs.filter("held"), network)
    assert told.filter("lang = lang_pred").count() > 0.97 * told.count()
    strange = frame(spark, [None, "", "12 34 !?", "é"])
    rows = language.identify_language(strange, network).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and rows[3].lang_pred in network.languages
    assert all(0 <= r.score <= 1 for r in rows)


def test_documents_in_several_known_languages_stay(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    long = {n: [r.text for r in docs.filter((F.col("lang") == n) & (F.char_length("text") > 400)).orderBy("doc_id").limit(20).collect()] for n in ("en", "fr", "de")}
    mixed = ["\n".join([a[:400], b[:350], c[:250]]) for a, b, c in zip(*long.values())]
    rows = [(-1 - i, t, None, "mixed", len(t)) for i, t in enumerate(mixed)]
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(rows, docs.schema)), "")
    assert kept.filter("doc_id < 0").count() == len(mixed) == 20


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = [rng.normal(0, 0.5, s).astype(np.float32) for s in ((2, 24, 256), (2, 24, 8), (2, 3, 8), (3, 1))]
    steps, labels = rng.integers(0, 256, (6, 5)), np.array([0, 1, 2, 1, 0])

    def loss():
        inputs, recurrent, outputs, bias = weights
        first = language._read(inputs[0], recurrent[0], steps)
        second = language._read(inputs[1], recurrent[1], steps[::-1])[::-1]
        chance = language._softmax((outputs[0] @ first + outputs[1] @ second + bias).astype(float), 1)
        return -np.log(chance[:, labels, np.arange(5)]).mean()

    for w, g in zip(weights, language._gradients(weights, steps, labels)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old = w[at]
        w[at] = old + 0.01
        up = loss()
        w[at] = old - 0.01
        down = loss()
        w[at] = old
        assert (up - down) / 0.02 == pytest.approx(g[at], rel=0.03)


def test_license_notices(spark):
    texts = [
        "Some text\nReleased under the MIT License.\nmore", "Licensed under CC BY-NC 4.0.", "He lost his driving license in the spring.",
        "licensed under the apache license, version 2.0", None, "", "The permission was granted by the council.", prose(1, 300),
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    got = {(r.doc_id, r.paragraph, r.license) for r in licenses.license_notices(frame(spark, texts)).collect()}
    assert got == {(0, 1, "MIT"), (1, 0, "CC-BY-NC"), (3, 0, "Apache-2.0"), (8, 0, "GPL")}


def test_notices_that_training_has_not_seen(spark):
    known = {
        "This library is distributed under the MIT license": "MIT", "MIT License": "MIT", "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "The code is licensed under the Apache License, Version 2.0": "Apache-2.0", "All scripts are released under the BSD license": "BSD",
        "Published under the GNU General Public License, version 2": "GPL", "Texts are licensed under CC BY-SA 4.0": "CC-BY-SA",
        "The source is under the Mozilla Public License, version 2.0": "MPL-2.0", "The data are licensed under CC BY 4.0": "CC-BY",
    }
    foreign = [
        "Released under the Open Software License", "This project is licensed under the terms of the WTFPL license", "Licensed under the CDDL, version 1.0",
        "This work is licensed under the Python Software Foundation License, version 2", "This font is licensed under the SIL Open Font License, Version 1.1",
        "You can redistribute it under the terms of the Microsoft Public License", "Licensed under the Eclipse Public License, Version 1.0",
        "This is licensed under the GNU Lesser General Public License, version 2.1", "Released under the GNU Affero General Public License, version 3",
        "Licensed under the Academic Free License", "SPDX-License-Identifier: Zlib", "Permission to copy and use this software without fee is hereby granted",
    ]
    got = {r.doc_id: r.license for r in licenses.license_notices(frame(spark, [*known, *foreign])).collect()}
    assert got == dict(enumerate(known.values()))


def test_many_notices_in_one_text(spark):
    lines = ["Released under the MIT License", "Licensed under CC BY 4.0", "a line of its own"] * 1000
    got = licenses.license_notices(frame(spark, ["\n".join(lines)])).collect()
    assert sorted((r.paragraph, r.license) for r in got) == [(i, "MIT" if i % 3 == 0 else "CC-BY") for i in range(3000) if i % 3 < 2]


@pytest.mark.parametrize("width", [12, 40, 72, 80])
def test_wrapped_license_notices(spark, width):
    long = {f: max(t, key=len) for f, t in licenses.TEMPLATES.items() if f in ("MIT", "BSD", "GPL")}
    texts = [prose(1, 9) + "\n\n" + "\n".join(" * " + x for x in textwrap.wrap("Made up. " + t + " and so on", width, break_long_words=False)) + "\n\n" + prose(2, 9) for t in long.values()]
    got = [(r.doc_id, r.license) for r in licenses.license_notices(frame(spark, texts)).collect()]
    assert sorted(got) == list(enumerate(long))


@pytest.mark.parametrize("operator", [
    lambda d: neardup.near_duplicate_groups(d), quality.quality_rules, mixture.mixing_plan, mixture.mix_sources, tokencount.token_counts,
    lambda d: packing.pack(packing.token_pieces(d)), passages.drop_repeated_passages, licenses.license_notices,
    lambda d: language.identify_language(d, language.fit_language_model(d)),
])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, ["x"]).filter("doc_id > 5")).count() == 0


def test_extra_columns_keep_their_values(spark):
    """Every stage, on a table whose other columns have names that operators use for themselves."""
    extra = ["name", "n", "mix", "mix_source", "span_key", "span_hash", "free", "size", "place", "digest", "first_key", "known_key", "label", "target"]
    texts = [prose(i, 80) for i in range(12)] + [None, "", prose(3, 80)]
    rows = [(i, t, "en", "s", 1, *(f"{c}{i}" for c in extra)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        if name == "sequence packing":
            out = packing.pack(docs.select("*", F.lit(5).cast("long").alias("length")))
        kept = out.select("doc_id", *extra).collect()
        assert kept and all(r[c] == f"{c}{r.doc_id}" for r in kept for c in extra), name
        assert len(set(out.columns)) == len(out.columns)
