"""Packing tokenised documents into sequences of a fixed length.

Pieces are dealt over tasks, and each task packs its own by best-fit
decreasing.  A lower bound from dual feasible functions tells how many
sequences a set of pieces needs at least.  While there are more sequences than
the bound asks for, tasks give up the pieces of sequences that are not full,
these are dealt anew, and packed again.
"""

from __future__ import annotations

import json
import os
import zlib
from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .wordarrays import blocks

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs, on average.
TASK_PIECES = 20_000
#: Column for the room left in a piece's sequence, while packing.
FREE = "packing: free"


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken

    table = {b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def token_pieces(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end_id: int = 2,
    with_ids: bool = True, text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """(key, piece, start, length, ids_crc32[, ids]): every document's tokens, cut where longer than ``capacity``.

    A document is the ids of its whole text (null: empty) and then ``end_id``.
    All pieces but the first are full, so the first may be shorter.  Names of
    special tokens in a text get the ids of these.  ``ids_crc32`` is over the ids
    as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is a rank file of a byte-level BPE vocabulary, by default
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.  The tokenizer's
    definition lies beside it, with the ending .json.  The Spark driver reads
    both once.
    """
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        text_of_file = file.read()
    special = [t["content"] for t in json.loads(text_of_file)["added_tokens"]]
    definition = docs.sparkSession.sparkContext.broadcast(text_of_file)
    names = [key, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def encode(body: str):
        if not any(name in body for name in special):
            try:
                return _encoder(ranks.value).encode_to_numpy(body, disallowed_special=())
            except ValueError:
                # The fast encoder's pattern gives up on very long runs of white space.
                pass
        return _tokenizer(definition.value).encode(body, add_special_tokens=False).ids

    def cut(batches):
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                rows, piece, start, length, crc, ids = [], [], [], [], [], []
                raw = data.tobytes()
                for i in range(end - first):
                    tokens = np.append(encode(raw[offsets[i] : offsets[i + 1]].decode("utf-8", "replace")), end_id).astype("<u4")
                    cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append(first + i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(tokens[a:b].tobytes()))
                        if with_ids:
                            ids.append(tokens[a:b].view(np.int32))
                columns = [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names)

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    )


def least_sequences(lengths: np.ndarray, capacity: int, times: np.ndarray | None = None) -> int:
    """A number of sequences that no packing of the lengths, each taken ``times``, can go below.

    For every t up to half the capacity, a dual feasible function counts
    lengths over capacity - t as whole sequences, those from t on by their
    share, and shorter ones not at all.
    """
    count = np.bincount(lengths, times, minlength=capacity + 1).astype(np.int64)
    pieces, tokens = np.cumsum(count[::-1])[::-1], np.cumsum((count * np.arange(capacity + 1))[::-1])[::-1]
    t = np.arange(1, capacity // 2 + 1)
    over = capacity - t + 1
    return int(np.max(pieces[over] - (tokens[over] - tokens[t]) // capacity, initial=-(-int(tokens[0]) // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of every length, and each sequence's free space, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, free = 0, []  # bit r of ``some`` is set while a sequence has exactly r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = some >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            at = room[space].pop()
            if not room[space]:
                some &= ~(1 << space)
        else:
            at, space = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - space
        free[at] = space - size
        if free[at]:
            room[free[at]].append(at)
            some |= 1 << free[at]
    return sequence, offset, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length", most_rounds: int = 8) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies, without gaps from offset 0.

    ``length`` must be between 1 and ``capacity``.  Repeated rows are packed one
    by one.  Columns named sequence_id or offset are replaced.  Packing ends
    when the bound is met, or when dealing anew saves no sequence.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    rows = cut_lineage(pieces.drop("sequence_id", "offset"))
    kind = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes)
    place = rows.columns.index(length)

    def packer(turn: int):
        def run(batches):
            from pyspark import TaskContext

            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            held = pa.Table.from_batches(batches)
            sizes = held.column(place).to_numpy()
            sequence, offset, free = best_fit(sizes, capacity)
            name = sequence + (turn << 58) + (TaskContext.get().partitionId() << 28)
            out = held.append_column("sequence_id", pa.array(name)).append_column("offset", pa.array(offset))
            yield from out.append_column(FREE, pa.array(free[sequence])).combine_chunks().to_batches(max_chunksize=10_000)

        return run

    def deal(part: DataFrame, n: int, turn: int) -> DataFrame:
        return cut_lineage(
            part.select(*rows.columns).repartition(max(1, -(-n // TASK_PIECES)))
            .mapInArrow(packer(turn), f"{kind}, sequence_id long, offset long, `{FREE}` long")
        )

    packed = deal(rows, rows.count(), 0)
    done = packed.filter(F.col(FREE) == 0)
    rest = packed.filter(F.col(FREE) > 0)
    for turn in range(1, most_rounds):
        # One row for each length.  The bound holds for all tasks together: each may be at its own, and yet their last sequences fit into fewer.
        sizes = rest.groupBy(length).agg(F.count("*"), F.count(F.when(F.col("offset") == 0, 1))).collect()
        size, times, firsts = np.array(sizes, np.int64).reshape(-1, 3).T
        sequences = int(firsts.sum())
        if sequences <= least_sequences(size, capacity, times):
            break
        again = deal(rest, int(times.sum()), turn)
        if again.filter("offset = 0").count() >= sequences:
            break
        done, rest = done.unionByName(again.filter(F.col(FREE) == 0)), again.filter(F.col(FREE) > 0)
    return done.unionByName(rest).drop(FREE)
