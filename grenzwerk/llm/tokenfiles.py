"""Token ids of a corpus in compact binary files.

Ids are written by an asymmetric numeral system (rANS) with one frequency table
for the whole corpus.  Many interleaved states share one stream of 32-bit words,
so that numpy codes a row of ids at a time.  Blocks are independent, and within
a block checkpoints hold the states, so that reading can begin at any of them.
Each stretch between two checkpoints has a checksum.

A file is self-contained: magic, blocks, then the frequency table, checkpoints
and documents as Arrow streams, their three sizes, and the magic again.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .wordarrays import blocks, prefix_sums, span_hashes, words

MAGIC = b"RANSTOK1"
#: Frequencies add up to 2 ** SCALE; states are at least 2 ** LOW.
SCALE, LOW = 20, 31
LANES = 2048
#: Ids between two checkpoints, in a block, and in a task's share of a corpus.
STRETCH, BLOCK, SHARE = 1 << 19, 1 << 21, 1 << 23
#: Words whose ids a task remembers.
REMEMBERED = 1_000_000


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2 ** SCALE; every id that occurs has at least 1."""
    present = np.flatnonzero(counts)
    if len(present) >= 1 << SCALE:
        raise ValueError("too many different ids for the frequency table")
    out = np.zeros(len(counts), np.uint64)
    share = counts[present].astype(np.float64) / counts.sum()
    out[present] = 1 + np.floor(share * ((1 << SCALE) - len(present))).astype(np.uint64)
    out[np.argmax(counts)] += np.uint64((1 << SCALE) - int(out.sum()))
    return out


def encode_block(ids: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """(words, checkpoints) of up to BLOCK ids; a checkpoint is (place in ``words``, states)."""
    first = np.cumsum(freq) - freq
    state = np.full(LANES, 1 << LOW, np.uint64)
    out, marks, size = [], [], 0
    for step in reversed(range(-(-len(ids) // LANES))):
        row = ids[step * LANES : (step + 1) * LANES]
        x, f = state[: len(row)], freq[row]
        over = x >= f << np.uint64(32 + LOW - SCALE)
        out.append(x[over].astype("<u4"))
        size += len(out[-1])
        x = np.where(over, x >> np.uint64(32), x)
        high, low = np.divmod(x, f)
        state[: len(row)] = (high << np.uint64(SCALE)) + low + first[row]
        if step * LANES % STRETCH == 0:
            marks.append((size, state.copy()))
    # Rows were coded from the last to the first, and are read the other way round.
    return np.concatenate(out[::-1]), [(size - at, states) for at, states in reversed(marks)]


def decode_stretch(stream: np.ndarray, state: np.ndarray, n: int, freq: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The next ``n`` ids after a checkpoint; ``slots`` holds the id of every slot of the frequency table."""
    first = np.cumsum(freq) - freq
    state, ids, at = state.copy(), np.empty(n, slots.dtype), 0
    for begin in range(0, n, LANES):
        x = state[: min(LANES, n - begin)]
        slot = x & np.uint64((1 << SCALE) - 1)
        row = slots[slot]
        ids[begin : begin + len(x)] = row
        x = freq[row] * (x >> np.uint64(SCALE)) + slot - first[row]
        under = np.flatnonzero(x < 1 << LOW)
        x[under] = (x[under] << np.uint64(32)) | stream[at : at + len(under)]
        at += len(under)
        state[: len(x)] = x
    return ids


#: Marks the end of a word in the fast encoder; no text in UTF-8 has this byte.
_WORD_END = b"\xff"


def _pieces_encoder(definition: str):
    """A function from the bytes of a lower-case word to its ids, for a byte-level vocabulary with word ends."""
    import tiktoken

    # Printable bytes stand for themselves; the others have the letters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    model = json.loads(definition)["model"]
    end, ranks = model["end_of_word_suffix"], {_WORD_END: 1 << 30}
    for token, rank in model["vocab"].items():
        body = token.removesuffix(end)
        if body and all(c in letters for c in body):
            ranks[bytes(letters[c] for c in body) + (_WORD_END if token.endswith(end) else b"")] = rank
    ranks |= {bytes([b]): (1 << 30) + b for b in range(256) if bytes([b]) not in ranks}
    return tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece


class WordEncoder:
    """Ids of many texts at once, for a tokenizer that drops white space and joins nothing over it.

    Each word is encoded once and then remembered.  Words of letters, with
    punctuation marks behind them, take a fast way to the same ids.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.piece, self.end_id = Tokenizer.from_str(definition), _pieces_encoder(definition), end_id
        self.clear()

    def clear(self):
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.array([self.end_id], np.int32), np.array([0, 1])

    def word(self, word: str) -> list[int]:
        body = word.rstrip(".,;:!?")
        lower = body.lower()
        if lower.isalpha() and len(body) < 100 and (body.isascii() or "\u03a3" not in body and is_normalized("NFC", body)):
            ids = self.piece(lower.encode() + _WORD_END)
            return ids + self.piece(word[len(body) :].encode() + _WORD_END) if len(body) < len(word) else ids
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def learn(self, at: np.ndarray, hashes: np.ndarray, found: list[str]):
        ids = [self.word(w) for w in found]
        self.keys = np.insert(self.keys, at, hashes)
        self.place = np.insert(self.place, at, np.arange(len(found)) + len(self.bounds) - 1)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes): every text's ids and then the end id, and how many these are."""
        starts, ends, rows = words(data, offsets)
        hashes, first, back = np.unique(span_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(hashes) > REMEMBERED:
            self.clear()
        at = np.searchsorted(self.keys, hashes)
        new = np.append(self.keys, np.uint64(0))[at] != hashes
        new |= at == len(self.keys)
        raw = data.tobytes()
        self.learn(at[new], hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = self.place[np.searchsorted(self.keys, hashes)][back]
        # The end id is the first thing known; it follows each text's last word.
        last = np.searchsorted(rows, np.arange(len(offsets) - 1), "right")
        place = np.insert(place, last, 0)
        size = np.diff(self.bounds)[place]
        begin = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.bounds[place] - begin, size) + np.arange(size.sum())]
        stop = np.append(begin, len(ids))[last + np.arange(len(last)) + 1]
        return ids, np.diff(stop, prepend=0)


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    return WordEncoder(definition, end_id)


def encode(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, size, packed): every text's ids and then ``end_id``, as compressed little-endian numbers of 32 bits.

    ``vocabulary`` is a tokenizer's definition, by default word_bpe_49k.json in
    the folder TOKENIZER_DIR.  It must be a byte-level one with word ends that folds
    case, drops white space and joins nothing over it.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                ids, sizes = _encoder(definition.value, end_id)(data, offsets)
                packed = [pa.compress(part.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for part in np.split(ids, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(sizes), pa.array(packed, pa.binary())], [key, "size", "packed"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, size long, packed binary")


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(packed, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _table(columns: dict) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with ipc.new_stream(sink, table.schema, options=ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, folder: str, key: str = "doc_id", **options) -> DataFrame:
    """Write all documents' ids, in ascending order of their keys; returns (path, start, n_tokens, n_docs) per file.

    ``start`` counts the ids in all files before.  A null key comes first, and
    rows with equal keys follow each other.  A null text is an empty one, of which
    only the end id is written.  No documents make no files.  Options are those
    of ``encode``.  A task that runs again leaves files that nothing refers to.
    """
    held = cut_lineage(encode(docs, key=key, **options).withColumn("row", F.monotonically_increasing_id()))

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = np.bincount(np.concatenate([_unpack(p.as_py(), n) for n, p in zip(part.column(0).to_pylist(), part.column(1))]))
                total, found = (total, found) if len(total) >= len(found) else (found, total)
                total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    # One row for each id of the vocabulary.
    seen = held.select("size", "packed").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(seen.column("id").to_pylist(), default=0) + 1, np.int64)
    counts[seen.column("id").to_numpy()] = seen.column("n").to_numpy()
    freq = frequencies(counts) if len(seen) else counts.astype(np.uint64)
    key_type = held.select(key).limit(0).toArrow().schema.field(0).type

    def write(batches):
        from pyspark import TaskContext

        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name, out, waiting, held_ids = f"{uuid.uuid4().hex}.rans", None, [], 0
        keys, sizes, marks, written = [], [], [], 0

        def flush(everything: bool):
            nonlocal waiting, held_ids, written
            ids = np.concatenate(waiting)
            while len(ids) >= BLOCK or (everything and len(ids)):
                block, ids = ids[:BLOCK], ids[BLOCK:]
                stream, checkpoints = encode_block(block, freq)
                for i, (at, states) in enumerate(checkpoints):
                    part = block[i * STRETCH : (i + 1) * STRETCH]
                    stop = checkpoints[i + 1][0] if i + 1 < len(checkpoints) else len(stream)
                    marks.append((out.tell() + 4 * at, 4 * (stop - at), len(part), zlib.crc32(part.tobytes()), states.astype("<u8").tobytes()))
                out.write(stream.tobytes())
                written += len(block)
            waiting, held_ids = [ids], len(ids)

        for batch in batches:
            for row_key, size, packed in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2)):
                if out is None:
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(MAGIC)
                waiting.append(_unpack(packed.as_py(), size))
                held_ids += size
                keys.append(row_key.as_py())
                sizes.append(size)
                if held_ids >= BLOCK:
                    flush(False)
        if out is not None:
            flush(True)
            at, length, n, crc, states = zip(*marks)
            sections = [
                _table({"frequency": freq.astype(np.uint32)}),
                _table({"at": at, "length": length, "n": n, "crc": crc, "states": states}),
                _table({"key": pa.array(keys, key_type), "size": sizes}),
            ]
            out.write(b"".join(sections) + struct.pack("<3Q", *map(len, sections)) + MAGIC)
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "n_tokens": [written], "n_docs": [len(keys)]})

    n = -(-int(counts.sum()) // SHARE) or 1
    order = [F.col(key).asc_nulls_first(), F.col("row")]
    dealt = held.repartitionByRange(n, *order).sortWithinPartitions(*order).select(key, "size", "packed")
    files = cut_lineage(dealt.mapInArrow(write, "part long, path string, n_tokens long, n_docs long"))
    # One row for each file.
    listed = sorted(files.collect(), key=lambda r: r.part)
    starts = np.cumsum([0, *(r.n_tokens for r in listed)]).tolist()
    rows = [(r.path, s, r.n_tokens, r.n_docs) for r, s in zip(listed, starts)]
    return docs.sparkSession.createDataFrame(rows, "path string, start long, n_tokens long, n_docs long")


class TokenFile:
    """A written file: its documents, and any stretch of its ids."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(24 + len(MAGIC), size - 24 - len(MAGIC))
        if self.file.read_at(len(MAGIC), 0) != MAGIC or tail[24:] != MAGIC:
            raise ValueError(f"{path} is no token file, or is cut short")
        lengths = struct.unpack("<3Q", tail[:24])
        at = size - len(tail) - sum(lengths)
        tables = []
        for length in lengths:
            tables.append(ipc.open_stream(self.file.read_at(length, at)).read_all())
            at += length
        self.freq = tables[0].column(0).to_numpy().astype(np.uint64)
        self.slots = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))
        self.marks, self.documents = tables[1], tables[2]
        self.first = np.append(0, np.cumsum(self.marks.column("n").to_numpy()))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``; only the stretches that hold them are decoded."""
        i, j = np.searchsorted(self.first, start, "right") - 1, np.searchsorted(self.first, stop, "left")
        parts = []
        for at, length, n, crc, states in zip(*(c.to_pylist() for c in self.marks.slice(i, j - i).columns)):
            ids = decode_stretch(np.frombuffer(self.file.read_at(length, at), "<u4"), np.frombuffer(states, "<u8"), n, self.freq, self.slots)
            if zlib.crc32(ids.tobytes()) != crc:
                raise ValueError("ids do not match their checksum")
            parts.append(ids)
        return np.concatenate(parts or [np.zeros(0, np.uint32)])[start - self.first[i] : stop - self.first[i]]


def read_token_files(files: DataFrame, key: str = "doc_id", kind: str = "long", with_ids: bool = False) -> DataFrame:
    """(key, start, n_tokens, ids_crc32[, ids]) of every document in written files.

    ``kind`` is the key's type.  ``ids_crc32`` is over the ids as little-endian
    unsigned 32-bit numbers.  Several tasks share a large file.
    """
    ship_package(files.sparkSession)
    names = [key, "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def read(batches):
        for batch in batches:
            for path, start, share, shares in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                stop = np.append(0, np.cumsum(file.documents.column("size").to_numpy()))
                # A share has the documents that begin in its part of the ids.
                a, b = np.searchsorted(stop[:-1], [stop[-1] * share // shares, stop[-1] * (share + 1) // shares])
                while a < b:
                    c = min(b, max(a + 1, int(np.searchsorted(stop, stop[a] + BLOCK, "right")) - 1))
                    ids = file.read(int(stop[a]), int(stop[c]))
                    own = np.split(ids, stop[a + 1 : c] - stop[a])
                    columns = [file.documents.column("key").slice(a, c - a).combine_chunks(), pa.array(start + stop[a:c]), pa.array(np.diff(stop[a : c + 1])), pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns + [pa.array([x.view(np.int32) for x in own], pa.list_(pa.int32()))] * with_ids, names)
                    a = c

    shares = F.greatest(F.lit(1), F.ceil(F.col("n_tokens") / SHARE)).cast("int")
    parts = files.select("path", "start", shares.alias("shares")).select("path", "start", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "shares")
    schema = f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return parts.repartition(max(1, parts.count())).mapInArrow(read, schema)
