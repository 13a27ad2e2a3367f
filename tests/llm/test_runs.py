"""Runs of repeated words against a search that tries every period, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from grenzwerk.llm import runs as R


def brute_runs(w, shortest=24, times=3):
    """Every maximal stretch for each period that has no smaller one."""
    found = {}
    for p in range(1, len(w) // times + 1):
        i = 0
        while i + p < len(w):
            if w[i] != w[i + p]:
                i += 1
                continue
            a = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            length = i + p - a
            if length >= max(shortest, times * p):
                found.setdefault((a, length), p)
    return sorted((a, length, p) for (a, length), p in found.items())


def collapsed(w, found):
    gone = {i for a, length, p in found for i in range(a + p, a + length)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def made_up_texts(seed, n=150):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a b c d e f g h " * 3, "a b c d e f g h i " * 3, "ä\x0bß\x0c漢\r\n" * 30, "z " * 3000]
    for _ in range(n):
        w = []
        while len(w) < rng.randint(1, 300):
            few = [rng.choice("abc") if rng.random() < 0.6 else f"w{rng.randint(0, 9)}" for _ in range(rng.randint(1, 12))]
            w += few * rng.choice([1, 1, 2, 3, 5, 9]) + few[: rng.randint(0, len(few))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(w))
    return texts + texts[-2:]


def test_every_run_is_found(spark, monkeypatch):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, start int")
    got = {r.doc_id or 0: r for r in R.word_runs(docs).collect()}
    reports = {r.doc_id or 0: r for r in R.run_report(R.word_runs(docs)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = [x.decode() for x in (t or "").encode().split()]
        want = brute_runs(w)
        assert [tuple(r) for r in got[i].runs] == want, t
        assert got[i].collapsed == collapsed(w, want)
        r = reports[i]
        assert r.n_runs == len(want)
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(w, want).encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in want).encode()).hexdigest()
        if want:
            best = min(want, key=lambda x: (-(x[1] * 10**12 // x[2]), x[0], x[2]))
            assert (r.start, r.length, r.period, r.exponent_milli) == (*best, 1000 * best[1] // best[2])
        else:
            assert (r.start, r.length, r.period, r.exponent_milli) == (None,) * 4
    assert sum(map(len, (g.runs for g in got.values()))) > 100


@pytest.mark.parametrize("seed", range(4))
def test_short_runs_of_two_symbols(seed):
    rng = random.Random(seed)
    for _ in range(60):
        w = [rng.choice([1, 2]) for _ in range(rng.randint(1, 40))]
        assert [tuple(r) for r in R.find_runs(np.array([*w, 0]), 1, 3, 3).tolist()] == brute_runs(w, 3, 3)


def test_suffix_tree_orders_suffixes():
    rng = random.Random(1)
    s = [rng.randint(1, 3) for _ in range(300)] + [0]
    suffixes, depths = R.SuffixTree(s).tour(np.arange(4))
    assert suffixes.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
    for a, b, d in zip(suffixes, suffixes[1:], depths[1:]):
        assert s[a : a + d] == s[b : b + d] and s[a + d] != s[b + d]


def test_no_rows(spark):
    assert R.run_report(R.word_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
