"""Find and cut passages of benchmark items in training documents.

Both sides are normalised to lower-case words of letters and digits. The runs
of ``window`` words of all items make a hash set that every executor holds; the
documents are scanned once, where they lie, and nothing is shuffled. A second,
independent hash of the words confirms each hit.

Only a set of bounded size is sent to the executors: items beyond
``block_bytes`` of text are dealt into blocks, and the documents pass one block
after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpisentry.llm.grouping import others
from kpisentry.llm.substring_dedup import kept_texts
from kpisentry.llm.words import (
    ALPHANUMERIC,
    Words,
    covered,
    find_words,
    released,
    text_buffer,
    text_slices,
    window_hashes,
    window_starts,
)
from kpisentry.session import checkpoint_root

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20
_SIEVE_BITS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def normalised_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return find_words(_LOWER[data], bounds, ALPHANUMERIC)


class ItemWindows:
    """All windows of some benchmark items, by their number of words."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        self.ids = np.array(ids, dtype=object)
        words = normalised_words(*text_buffer(pa.array(texts, pa.string())))
        hashes, counts, item = words.hashes(), words.counts, words.text_of_word()
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in sorted({min(window, int(c)) for c in counts if c}):
            fits = window_starts(words.firsts, size)
            at = np.flatnonzero(fits & ((counts == size) | (size == window))[item])
            keys = window_hashes(hashes, size)[at]
            order = np.argsort(keys, kind="stable")
            sieve = np.zeros(1 << _SIEVE_BITS, bool)
            sieve[keys & np.uint64((1 << _SIEVE_BITS) - 1)] = True
            self.by_size[size] = (sieve, keys[order], window_hashes(hashes, size, seed=1)[at][order], item[at][order])

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flags of the words inside an occurrence, and the (text, item) pairs that occur."""
        hashes, texts = words.hashes(), words.text_of_word()
        hit, pairs = np.zeros(len(hashes), bool), []
        for size, (sieve, keys, checks, items) in self.by_size.items():
            found = window_hashes(hashes, size)
            at = np.flatnonzero(sieve[found & np.uint64((1 << _SIEVE_BITS) - 1)])
            at = at[window_starts(words.firsts, size)[at]]
            lo, hi = np.searchsorted(keys, found[at], "left"), np.searchsorted(keys, found[at], "right")
            at, lo, n = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
            if not len(at):
                continue
            entry = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            place = np.repeat(at, n)
            same = checks[entry] == window_hashes(hashes, size, seed=1)[place]
            place, entry = place[same], entry[same]
            hit |= covered(np.unique(place), size, len(hashes))
            pairs.append(np.stack([texts[place], items[entry]], 1))
        found_pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        return hit, found_pairs[:, 0], found_pairs[:, 1]


def cut_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document with the words of benchmark passages cut out.

    A passage is any run of ``window`` consecutive words of an item, or the
    whole of a shorter item. Returns ``id``, ``text`` (what is left; untouched
    texts come back as they were), ``n_words``, ``n_hit`` (words inside
    passages), ``items`` (ids of the items found, as sorted strings) and
    ``others`` (the input's other columns).

    Null and empty texts have no words and come back empty; items without words
    are never found. An item id that several rows carry is listed once; items
    without an id are listed as an empty string.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("id"),
        F.coalesce(F.col(item_text_column), F.lit("")).alias("text"),
    )
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.lit(None).cast("array<long>").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
        others(docs, [id_column, text_column]).alias("others"),
    )
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = ItemWindows([r.id for r in own], [r.text for r in own], window)
        found = _scan(found, docs.sparkSession.sparkContext.broadcast(index))
        if block + 1 < blocks:  # one block at a time in the executors' memory
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
    return _cut(found)


def _rebuilt(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: columns.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)})


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in released(batches):
        _, bounds = text_buffer(batch.column("text"))
        for lo, hi in text_slices(bounds, _SLICE_BYTES):
            part = batch.slice(lo, hi - lo)
            yield part, *text_buffer(part.column("text"))


def _scan(found: DataFrame, index) -> DataFrame:
    """Add the hit words and items of one block of items to each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: ItemWindows = index.value
        for part, data, bounds in _slices(batches):
            words = normalised_words(data, bounds)
            hit, texts, items = windows.hits(words)
            hits, names = part.column("hits").to_pylist(), part.column("items").to_pylist()
            for text in np.unique(texts):
                own = np.flatnonzero(hit[words.firsts[text] : words.firsts[text + 1]])
                hits[text] = np.union1d(hits[text] or [], own).astype(np.int64)
                names[text] = sorted({*(names[text] or []), *windows.ids[items[texts == text]]})
            yield _rebuilt(
                part, {"hits": pa.array(hits, pa.list_(pa.int64())), "items": pa.array(names, pa.list_(pa.string()))}
            )

    return found.mapInArrow(scan, found.schema)


def _cut(found: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in _slices(batches):
            words = normalised_words(data, bounds)
            gone = np.zeros(len(words.starts), bool)
            n_hit = np.zeros(len(part), np.int64)
            for i in np.flatnonzero(part.column("hits").is_valid().to_numpy(zero_copy_only=False)):
                own = part.column("hits")[int(i)].values.to_numpy()
                gone[words.firsts[i] + own] = True
                n_hit[i] = len(own)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part.column("id"),
                    "text": kept_texts(Words(data, words.starts, words.ends, words.firsts), bounds, gone, False),
                    "n_words": pa.array(words.counts.astype(np.int64)),
                    "n_hit": pa.array(n_hit),
                    "items": part.column("items").fill_null([]),
                    "others": part.column("others"),
                }
            )

    fields = {f.name: f for f in found.schema.fields}
    schema = T.StructType(
        [
            fields["id"],
            fields["text"],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            fields["items"],
            fields["others"],
        ]
    )
    return found.mapInArrow(cut, schema)


def benchmark_contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of benchmark items, and which items those are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return cut_benchmark_passages(docs, benchmark).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
