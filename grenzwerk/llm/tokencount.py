"""Token counts of a unigram vocabulary, without tokenising any word twice.

The distinct words of a block of texts form a trie.  The best segmentation of
a prefix is worked out once for all words that share it, level by level, and
the number of tokens at a word's last node is its count.  Nothing is shuffled.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .wordarrays import blocks, prefix_sums, span_hashes, words

#: Put before every word, as in the vocabulary.
MARK = "▁".encode()
BLOCK_BYTES = 4 << 20
#: Words of more bytes are counted on their own: they share no prefix worth a level of the trie for each byte.
LONG = 512
#: Bytes of a long word whose pieces are looked up at once.
STRETCH = 1 << 20


def piece_scores(model: bytes) -> dict[bytes, float]:
    """Pieces of a vocabulary with log-probabilities by Zipf's law over their ranks."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    ranked = sorted(ids, key=lambda i: (-vocabulary.get_score(i), i))
    total = np.log(np.sum(1 / (np.arange(len(ranked)) + 3.0)))
    return {vocabulary.id_to_piece(i).encode(): float(-np.log(r + 3.0) - total) for r, i in enumerate(ranked)}


@lru_cache(maxsize=2)
def _lookup(model: bytes):
    """Sorted hashes of the pieces, their scores, a filter by low bits, and the length of the longest."""
    scores = piece_scores(model)
    data = np.frombuffer(b"".join(scores), np.uint8)
    ends = np.cumsum([len(p) for p in scores])
    hashes = span_hashes(prefix_sums(data), np.append(0, ends[:-1]), ends)
    order = np.argsort(hashes)
    maybe = np.zeros(1 << 22, bool)
    maybe[hashes & np.uint64((1 << 22) - 1)] = True
    return hashes[order], np.array(list(scores.values()))[order], maybe, max(map(len, scores))


def _pieces(total: np.ndarray, starts: np.ndarray, ends: np.ndarray, table) -> tuple[np.ndarray, np.ndarray]:
    """Which of the spans are pieces, and their scores."""
    hashes, scores, maybe, _ = table
    h = span_hashes(total, starts, ends)
    hit = np.flatnonzero(maybe[h & np.uint64((1 << 22) - 1)])
    at = np.minimum(np.searchsorted(hashes, h[hit]), len(hashes) - 1)
    true = hashes[at] == h[hit]
    return hit[true], scores[at[true]]


def long_count(total: np.ndarray, start: int, end: int, table) -> int:
    """The same as ``trie_counts`` for one long span: pieces are looked up at many places at once, then places are taken in turn."""
    _, scores, _, longest = table
    byte_score = float(scores.min() - 10)
    best, tokens = [0.0], [0]  # of the last places, up to the current one
    for first in range(start, end, STRETCH):
        last = min(first + STRETCH, end)
        found = []
        for size in range(1, min(longest, last - start) + 1):
            stops = np.arange(max(first + 1, start + size), last + 1)
            hit, score = _pieces(total, stops - size, stops, table)
            found.append((stops[hit], np.full(len(hit), size), score))
        stops, sizes, score = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(stops, kind="stable")  # shorter pieces first
        hits = zip(sizes[order].tolist(), score[order].tolist())
        for n in np.bincount(stops - first, minlength=last - first + 1)[1:].tolist():
            top, count = best[-1] + byte_score, tokens[-1] + 1
            for _ in range(n):
                size, gain = next(hits)
                if best[-size] + gain >= top:
                    top, count = best[-size] + gain, tokens[-size] + 1
            best.append(top)
            tokens.append(count)
        best, tokens = best[-longest:], tokens[-longest:]
    return tokens[-1]


def trie_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table) -> np.ndarray:
    """Tokens in the best segmentation of each byte span, which must differ from each other.

    A byte that no piece covers is a token of its own, scored below any piece.
    Of equally good segmentations, the one with the longer last piece counts.
    """
    _, scores, _, longest = table
    byte_score = scores.min() - 10
    total = prefix_sums(data)
    if (long := ends - starts > LONG).any():
        out = np.zeros(len(starts), np.int64)
        out[long] = [long_count(total, a, b, table) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        out[~long] = trie_counts(data, starts[~long], ends[~long], table)
        return out
    order = np.argsort(starts - ends, kind="stable")
    starts, length = starts[order], (starts - ends)[order]  # lengths are negative, so in ascending order
    out = np.zeros(len(starts), np.int64)
    node = np.zeros(len(starts), np.int64)  # of each span, longest first, on the current level
    level = [(node, np.zeros(1), np.zeros(1, np.int64))]  # spans' nodes, best scores, tokens
    for depth in range(1, 1 - int(length.min(initial=0))):
        live = int(np.searchsorted(length, -depth, "right"))
        _, sample, node = np.unique(node[:live] * 256 + data[starts[:live] + depth - 1], return_index=True, return_inverse=True)
        end = starts[sample] + depth
        up, score, tokens = level[-1]
        best, count = score[up[sample]] + byte_score, tokens[up[sample]] + 1
        for size in range(1, min(longest, depth) + 1):
            hit, gain = _pieces(total, end - size, end, table)
            up, score, tokens = level[-size]
            back = up[sample[hit]]
            new = score[back] + gain
            better = new >= best[hit]
            hit, back = hit[better], back[better]
            best[hit], count[hit] = new[better], tokens[back] + 1
        level = [*level[-longest + 1 :], (node, best, count)]
        done = slice(int(np.searchsorted(length, -depth, "left")), live)
        out[order[done]] = count[node[done]]
    return out


def token_counts(docs: DataFrame, model: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_tokens) of every row; null and empty texts have none.

    ``model`` is a sentencepiece file, by default piece_bpe_32k.model in the
    folder TOKENIZER_DIR.  Words are runs of bytes other than ASCII white space.
    """
    ship_package(docs.sparkSession)
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        table = _lookup(pieces.value)
        for batch in batches:
            n_words, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, end, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                starts, ends, rows = words(data, offsets)
                hashes = span_hashes(prefix_sums(data), starts, ends)
                _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
                raw = data.tobytes()
                distinct = [MARK + raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
                stop = np.cumsum([len(w) for w in distinct], dtype=np.int64)
                tokens = trie_counts(np.frombuffer(b"".join(distinct), np.uint8), np.append(0, stop)[:-1], stop, table)
                n_words.append(np.bincount(rows, minlength=end - first))
                n_tokens.append(np.bincount(rows, tokens[which], end - first).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_tokens))], [key, "n_words", "n_tokens"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string")).mapInArrow(count, f"`{key}` {kind}, n_words long, n_tokens long")
