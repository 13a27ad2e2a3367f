"""Web archives and fingerprints on small rows that the tests make up."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from grenzwerk.llm import fingerprints, warc

PAGES = [
    (1, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example/", None), (4, "http://b.example/é\r\nX: 1", ""),
    (5, "http://c.example/", "line\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 50), (None, "http://d.example/", "<p>same</p>"), (7, "u", "ü" * 70_000), (2, None, "<p>same</p>"),
]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("path", F.lit("x"))
    written = warc.write_archives(pages, f"file://{scratch}/whole")
    records = warc.normalise(written, f"file://{scratch}/records")
    rows = warc.read_archives(records).collect()
    assert len(rows) == len(PAGES)
    expected = {k: (h or "").encode() for k, _, h in PAGES}
    for r in rows:
        payload = expected[int(r.record_key) if r.record_key else None]
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert {(r.record_key, r.refers_to) for r in rows if r.record_type == "revisit"} == {("1", "2"), (None, "2"), ("3", "4")}
    for row in records.collect():
        with open(row.index_path[7:]) as index, open(row.path[7:], "rb") as file:
            data = file.read()
            for line in index:
                at, size, name = line.split(" ")
                assert name.strip().encode() in gzip.decompress(data[int(at) : int(at) + int(size)])


def test_small_payloads_are_all_responses(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    written = warc.write_archives(pages, f"file://{scratch}/whole", min_bytes=100)
    rows = warc.read_archives(warc.normalise(written, f"file://{scratch}/records"), with_payload=False)
    assert rows.filter("record_type = 'revisit'").count() == 0


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.normalise(warc.write_archives(pages, f"file://{scratch}/a"), f"file://{scratch}/b")).count() == 0


def test_fingerprints(spark):
    sentence = [f"word{i * i} goes {i} to line{i % 7} and back" for i in range(300)]
    base, other = " ".join(sentence), " ".join(f"{i}th zebra quickly jumps {i ** 3}" for i in range(300))
    rows = [(0, base, base), (1, base, other), (2, base, base[: len(base) // 2] + other[:4000]), (3, None, ""), (4, "ab", "ab"), (5, "ab", "cd"), (6, "", base), (7, base, base + " tail")]
    texts = spark.createDataFrame(rows, "doc_id long, a string, b string").withColumn("class", F.lit(1))
    got = fingerprints.fingerprints(texts, {"a": "fa", "b": "fb"}, {"like": ("a", "b")}).orderBy("doc_id").collect()
    like = [r.like for r in got]
    assert like[0] == like[3] == like[4] == 1 and like[6] == 0 and like[5] < 0.3
    assert like[1] < 0.2 < like[2] < 0.9 < like[7]
    digests = {}
    for r, (_, x, y) in zip(got, rows):
        assert digests.setdefault(x or "", r.fa) == r.fa and digests.setdefault(y or "", r.fb) == r.fb


def test_entropy_classes_count_equal_pairs():
    import numpy as np

    data = np.frombuffer(b"abracadabra, the quick brown fox jumps over it all again", np.uint8)
    w = fingerprints.WINDOW
    expected = [sum(data[i + a] == data[i + b] for a in range(w) for b in range(a)) for i in range(len(data) - w + 1)]
    assert fingerprints.entropy_classes(data).tolist() == expected
