"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; nothing else is. Bins are filled one
at a time by *minimum bin slack*: the longest piece left opens the bin, and a
subset-sum table over the lengths left (one bit per reachable fill) finds the
combination that fills it best. Those pieces are then taken out. The pieces are
dealt at random into groups of about ``GROUP_BYTES`` of text, thousands of
sequences each, so that at most one poorly filled sequence per group is left.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.llm.tokens import encoder
from kpisentry.llm.words import released, text_buffer, text_slices

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
GROUP_BYTES = 32 << 20
_SLICE_BYTES = 1 << 22


def best_fill(lengths: list[int], stock: dict[int, list], room: int) -> list[int]:
    """The lengths, out of ``stock``, whose sum comes closest to ``room`` from below.

    ``lengths`` are the keys of ``stock`` in ascending order.
    """
    mask, full = (1 << (room + 1)) - 1, 1 << room
    reach, steps = 1, []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        for _ in range(min(len(stock[length]), room // length)):
            grown = reach | (reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach & full:
                break
        if reach & full:
            break
    left, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin and the place in it for each length; no bin holds more than ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    stock = {int(k): order[a:b].tolist() for k, a, b in _runs(lengths[order])}
    left = sorted(stock)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bin_ = 0

    def place(length: int, at: int) -> int:
        i = stock[length].pop()
        if not stock[length]:
            del stock[length], left[bisect_left(left, length)]
        bins[i], offsets[i] = bin_, at
        return at + length

    while left:
        at = place(left[-1], 0)
        for length in best_fill(left, stock, capacity - at):
            at = place(length, at)
        bin_ += 1
    return bins, offsets


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    heads = np.flatnonzero(np.diff(values, prepend=-1))
    yield from zip(values[heads], heads, np.append(heads[1:], len(values)))


def token_pieces(
    docs: DataFrame, tokenizer: str, id_column: str, text_column: str, capacity: int, end_id: int, keep_ids: bool
) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``capacity``: ``id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, with ``keep_ids``, ``token_ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            _, all_bounds = text_buffer(batch.column("text"))
            for lo, hi in text_slices(all_bounds, _SLICE_BYTES):
                part = batch.slice(lo, hi - lo)
                ids, bounds = encoder(tokenizer).encode(*text_buffer(part.column("text")), end_id)
                pieces = -(-np.diff(bounds) // capacity)
                text = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = bounds[text] + piece * capacity
                ends = np.minimum(starts + capacity, bounds[text + 1])
                raw = memoryview(ids.astype("<u4").tobytes())
                out = {
                    "id": part.column("id").take(pa.array(text)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(piece * capacity),
                    "length": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                }
                if keep_ids:
                    cuts = np.append(starts, len(ids)).astype(np.int32)
                    out["token_ids"] = pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * keep_ids
    return texts.mapInArrow(cut, schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is the path of a saved tokenizer that every executor can
    read. Each document is its token ids followed by ``end_id``; null and empty
    texts are the end id alone. Rows that repeat an id are packed each on its
    own; rows without an id are packed too. See :func:`token_pieces` for the
    other columns.
    """
    pieces = token_pieces(docs, tokenizer, id_column, text_column, capacity, end_id, keep_ids)
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = pack_lengths(group["length"].to_numpy(), capacity)
        first = group["part"][0].as_py() << 32
        return group.drop_columns("part").append_column("sequence_id", pa.array(bins + first)).append_column(
            "offset", pa.array(offsets)
        )

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("part").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def packed_sequences_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_sequences(docs, tokenizer, keep_ids=False).withColumnRenamed("id", "doc_id")
