"""Write a corpus as compressed token ids, and read single documents or all of it back.

The documents are ordered by id and cut into blocks. In each block, frequent
pairs of neighbouring ids are replaced by new symbols again and again (Re-Pair
grammar compression); symbols fit two bytes. A block is one row of a Parquet
dataset, so writing survives lost executors and reading needs no side files:

=============  =====================================================================
``shard``      place of the block's file in id order
``block``      place of the block in its shard
``ids``        document ids, ascending
``n_tokens``   tokens of each document, its end id included
``n_symbols``  symbols that stand for them in ``body``
``n_plain``    ids below this are tokens; rule k is symbol ``n_plain`` + k
``rules``      two symbols per rule (little-endian, two bytes each, four if ``wide``)
``expands``    tokens that each rule stands for (little-endian, four bytes each)
``body``       the symbols of all documents (as ``rules``)
=============  =====================================================================

No symbol reaches over the end of a document, so a document is decoded alone;
``expands`` finds a token's place in it without decoding what comes before.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpisentry.llm.tokens import encoder, pick
from kpisentry.llm.words import released, text_buffer, text_slices
from kpisentry.session import work_dir

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_BYTES = 32 << 20
_BLOCK_BYTES = 4 << 20
_MOST_ROUNDS = 6
_LEAST_COUNT = 16
_TABLE_BITS = 20
BLOCK_SCHEMA = (
    "shard int, block int, ids array<long>, n_tokens array<long>, n_symbols array<long>, n_plain int, wide boolean, "
    "rules binary, expands binary, body binary"
)


def compress(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Replace frequent pairs of ids by new symbols, within the documents that ``bounds`` delimits.

    Returns the symbols left, the documents' bounds in them, the rules (a pair
    of symbols each) and the first rule's symbol. Each pass counts all pairs
    and replaces those that are frequent, the most frequent first where two
    overlap, until none is left or the passes are used up.
    """
    plain = int(tokens.max()) + 1 if len(tokens) else 0
    body, rules, n = tokens.astype(np.int64), np.zeros((0, 2), np.int64), plain
    most = (1 << 16) if plain < (1 << 16) else 1 << 31
    for _ in range(_MOST_ROUNDS):
        if len(body) < 2:
            break
        keys = body[:-1] << 32 | body[1:]
        slots = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        inside = np.ones(len(keys), bool)
        ends = bounds[1:-1] - 1
        inside[ends[(ends >= 0) & (ends < len(keys))]] = False
        crowded = np.bincount(slots[inside], minlength=1 << _TABLE_BITS) >= _LEAST_COUNT
        at = np.flatnonzero(inside & crowded[slots])
        coded, n_keys = pa.array(keys[at]).dictionary_encode(), len(keys)
        del keys, slots, inside
        pairs, place = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        counts = np.bincount(place, minlength=len(pairs))
        counts[counts < _LEAST_COUNT] = 0
        if len(pairs) > most - n:
            counts[np.argsort(-counts, kind="stable")[max(0, most - n) :]] = 0
        rank = np.zeros(n_keys + 2, np.int32)
        rank[at + 1] = counts[place]
        taken = (rank[1:-1] > rank[:-2]) & (rank[1:-1] >= rank[2:])
        heads = taken[at]
        chosen = np.zeros(len(pairs), bool)
        chosen[place[heads]] = True
        used, symbol = np.flatnonzero(chosen), (np.cumsum(chosen) - 1)[place[heads]]
        if not len(used):
            break
        rules = np.concatenate([rules, np.stack([pairs[used] >> 32, pairs[used] & 0xFFFFFFFF], 1)])
        body[at[heads]] = n + symbol
        keep = np.ones(len(body), bool)
        keep[at[heads] + 1] = False
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        body, n = body[keep], n + len(used)
    return body, bounds, rules, plain


def expansions(rules: np.ndarray, plain: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols written out: their tokens in a row, and where each symbol's start and how many they are."""
    flat, starts, sizes = np.arange(plain), np.arange(plain), np.ones(plain, np.int64)
    done = 0
    while done < len(rules):
        ready = np.flatnonzero(rules[done:].max(1) >= len(starts))
        own = rules[done : done + int(ready[0]) if len(ready) else len(rules)]
        parts = own.reshape(-1)
        added = sizes[parts].reshape(-1, 2).sum(1)
        flat = np.concatenate([flat, pick(flat, starts[parts], sizes[parts])])
        starts = np.concatenate([starts, len(flat) - added.sum() + np.cumsum(added) - added])
        sizes = np.concatenate([sizes, added])
        done += len(own)
    return flat, starts, sizes


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write all documents to ``path`` in ascending order of id, each closed by ``end_id``.

    Null and empty texts are the end id alone. Rows that repeat an id stand
    next to each other; rows without an id come first.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    ordered = (
        docs.select(
            F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
        )
        .repartitionByRange(size // shard_bytes + 1, "id")
        .sortWithinPartitions("id")
        .withColumn("shard", F.spark_partition_id())
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in released(batches):
            _, all_bounds = text_buffer(batch.column("text"))
            for lo, hi in text_slices(all_bounds, _BLOCK_BYTES):
                part = batch.slice(lo, hi - lo)
                tokens, bounds = encoder(tokenizer).encode(*text_buffer(part.column("text")), end_id)
                body, symbols, rules, plain = compress(tokens, bounds)
                wide = plain + len(rules) > 1 << 16
                kind = "<u4" if wide else "<u2"
                row = {
                    "shard": part.column("shard")[0].as_py(),
                    "block": block,
                    "ids": part.column("id").to_pylist(),
                    "n_tokens": np.diff(bounds),
                    "n_symbols": np.diff(symbols),
                    "n_plain": plain,
                    "wide": wide,
                    "rules": rules.astype(kind).tobytes(),
                    "expands": expansions(rules, plain)[2][plain:].astype("<u4").tobytes(),
                    "body": body.astype(kind).tobytes(),
                }
                block += 1
                yield pa.RecordBatch.from_pydict({k: pa.array([v]) if k not in _TYPES else pa.array([v], _TYPES[k]) for k, v in row.items()})

    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


_TYPES = {"shard": pa.int32(), "block": pa.int32(), "n_plain": pa.int32(), "ids": pa.list_(pa.int64())}


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """All documents of :func:`write_token_files`: ``id``, ``start`` (tokens of all documents before
    it), ``n_tokens``, ``ids_crc32`` and, with ``keep_ids``, ``token_ids``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    # One row per shard meets in the only window without a key.
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    in_shard = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("within", in_shard).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("before") + F.col("within")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for row in batch.to_pylist():
                tokens = block_tokens(row)
                sizes = np.array(row["n_tokens"], np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                raw = memoryview(tokens.astype("<u4").tobytes())
                out = {
                    "shard": pa.array([row["shard"]] * len(sizes), pa.int32()),
                    "block": pa.array([row["block"]] * len(sizes), pa.int32()),
                    "id": pa.array(row["ids"], pa.int64()),
                    "offset": pa.array(bounds[:-1]),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array(
                        [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64()
                    ),
                }
                if keep_ids:
                    out["token_ids"] = pa.ListArray.from_arrays(
                        pa.array(bounds.astype(np.int32)), pa.array(tokens.astype(np.int32))
                    )
                yield pa.RecordBatch.from_pydict(out)

    schema = "shard int, block int, id long, offset long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * keep_ids
    return (
        blocks.mapInArrow(decode, schema)
        .join(starts, ["shard", "block"])
        .select(
            "id",
            (F.col("first") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids_crc32",
            *(["token_ids"] if keep_ids else []),
        )
    )


def block_tokens(block: dict, document: int | None = None) -> np.ndarray:
    """Token ids of a block, or of its ``document``-th document alone."""
    kind = "<u4" if block["wide"] else "<u2"
    rules = np.frombuffer(block["rules"], kind).astype(np.int64).reshape(-1, 2)
    body = np.frombuffer(block["body"], kind).astype(np.int64)
    if document is not None:
        first = sum(block["n_symbols"][:document])
        body = body[first : first + block["n_symbols"][document]]
    flat, starts, sizes = expansions(rules, block["n_plain"])
    return pick(flat, starts[body], sizes[body])


def token_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and list each document's place and digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path, keep_ids=False).withColumnRenamed("id", "doc_id")
