"""Collocations against plain Python on small rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from grenzwerk.llm import collocations as C

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for size in range(1, longest + 1):
                for i in range(len(w) - size + 1):
                    counts[lang][tuple(w[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in chosen.items():
            inside = any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in chosen.items())
            if not inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -s))
    return sorted(out)


def made_up_rows(seed, n=60):
    rng = random.Random(seed)
    vocabulary = ["of", "the", "Ünter", "New", "york", "CITY", "a", "b", "漢字", "👍", "x" * 300] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(None, None), ("en", ""), ("de", " \t\n.."), (None, "one"), ("en", "New York City " * 40)]
    for _ in range(n):
        w = rng.choices(vocabulary, weights, k=rng.randint(1, 120))
        rows.append((rng.choice([None, "en", "de", "und"]), "".join(x + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for x in w)))
    return rows + rows[-3:]


@pytest.mark.parametrize("longest, dictionary", [(3, 1 << 20), (3, 7), (2, 1 << 20), (4, 12)])
def test_collocations(spark, longest, dictionary):
    rows = made_up_rows(longest)
    docs = spark.createDataFrame([(g, t, "x", 1, 2) for g, t in rows], "lang string, text string, word string, n long, key long")
    got = C.collocations(docs, longest, 5, 25, dictionary=dictionary).collect()
    assert sorted(map(tuple, got)) == brute(rows, longest, 5, 25)
    assert got


def test_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert C.collocations(docs).collect() == []
    assert C.collocations(spark.createDataFrame([("en", None), (None, "a b")], "lang string, text string")).collect() == []
