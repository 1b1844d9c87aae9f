"""Find documents that are nearly the same, by the weighted overlap of their phrases.

A document is the multiset of its runs of five words. BagMinHash gives it a
signature in which two documents agree at a place with a probability equal to
their weighted Jaccard similarity: every phrase runs Poisson processes over the
weights it has (one per power of two, so that many repeats cost little more
than one), every point falls on a random place of the signature, and the
earliest point there wins. Processes stop once they can win nowhere.

Signatures are cut into bands; documents that share a band are candidates, and
each candidate pair is verified on the phrases themselves. At the threshold of
0.8, twenty bands of four miss a pair with a probability of 3 in 100,000.

Copies of the same words count as one document here. In each bucket, all are
first compared with one of them, which settles most groups. Buckets that still
hold several classes are compared in full: small ones pair by pair, large ones
in tiles of a bounded size that return a few links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.llm.components import connected_components
from kpisentry.llm.decontamination import normalised_words
from kpisentry.llm.scratch import Scratch
from kpisentry.llm.words import mix, mixed_seed, released, text_buffer, text_slices, window_hashes, window_starts

PHRASE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
_SLICE_BYTES = 1 << 20
# Buckets of up to so many texts are compared pair by pair, others tile by tile.
_FEW = 32
_TILE = 512
_VOCABULARY = 4096
_NODE = "struct<id:long,content:long,size:long>"


def phrases(data: np.ndarray, bounds: np.ndarray, size: int = PHRASE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct run of ``size`` words; a shorter text is one run."""
    words = normalised_words(data, bounds)
    hashes, texts, counts = words.hashes(), words.text_of_word(), words.counts
    found, owner = [], []
    for n in range(1, size + 1):
        at = np.flatnonzero(window_starts(words.firsts, n) & ((counts == n) | (n == size))[texts])
        found.append(window_hashes(hashes, n)[at] if len(at) else np.zeros(0, np.uint64))
        owner.append(texts[at])
    found, owner = np.concatenate(found), np.concatenate(owner)
    own = found ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, first, repeats = np.unique(own, return_index=True, return_counts=True)
    return owner[first], found[first], repeats


def bag_signatures(texts: np.ndarray, keys: np.ndarray, weights: np.ndarray, n: int, places: int) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags of (key, whole weight above 0); rows of empty bags are 0."""
    levels = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    owner = np.repeat(texts, levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    seed = mix(np.repeat(keys, levels) + level.astype(np.uint64) * np.uint64(mixed_seed(3)))
    cover = np.minimum(1.0, (np.repeat(weights, levels) - low) / width)
    time, count = np.zeros(len(owner)), np.zeros(len(owner), np.uint64)
    earliest, winner = np.full(n * places, np.inf), np.zeros(n * places, np.uint64)
    while len(owner):
        points = 1 if len(owner) > 50_000 else 16
        number = count[:, None] + np.arange(1, points + 1, dtype=np.uint64)
        draw = mix(seed[:, None] + number * np.uint64(mixed_seed(4)))
        gap = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width[:, None]
        at = time[:, None] + np.cumsum(gap, axis=1)
        draw = mix(draw + np.uint64(mixed_seed(5)))
        slot = owner[:, None] * places + (draw % np.uint64(places)).astype(np.int64)
        # A point of a weight beyond the phrase's own does not count.
        counted = (mix(draw) >> np.uint64(11)).astype(np.float64) / (1 << 53) < cover[:, None]
        slot, when, draw = slot[counted], at[counted], draw[counted]
        np.minimum.at(earliest, slot, when)
        won = earliest[slot] == when
        winner[slot[won]] = draw[won]
        time, count = at[:, -1], number[:, -1]
        alive = time < earliest.reshape(n, places).max(1)[owner]
        owner, seed, width, cover, time, count = (x[alive] for x in (owner, seed, width, cover, time, count))
    return winner.reshape(n, places)


def _contents(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's whole sequence of words."""
    words = normalised_words(data, bounds)
    hashes, at = words.hashes(), np.arange(len(words.starts)) - np.repeat(words.firsts[:-1], words.counts)
    out = []
    for seed in (6, 7):
        terms = mix(hashes + mix(at.astype(np.uint64) + np.uint64(mixed_seed(seed))))
        out.append(mix(np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])[words.firsts])))
    return out[0], out[1]


def _described(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """Of each document with words: its hashes, number of phrases and band hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            _, all_bounds = text_buffer(batch.column("text"))
            for lo, hi in text_slices(all_bounds, _SLICE_BYTES):
                part = batch.slice(lo, hi - lo)
                data, bounds = text_buffer(part.column("text"))
                owner, keys, counts = phrases(data, bounds)
                signature = bag_signatures(owner, keys, counts, len(part), bands * rows).reshape(len(part), bands, rows)
                band = np.arange(bands, dtype=np.uint64) * np.uint64(mixed_seed(8))
                for j in range(rows):
                    band = mix(band + signature[:, :, j])
                size = np.bincount(owner, counts, len(part)).astype(np.int64)
                content, check = _contents(data, bounds)
                edges = pa.array(np.arange(len(part) + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "content": pa.array(content.view(np.int64)),
                        "check": pa.array(check.view(np.int64)),
                        "size": pa.array(size),
                        "bands": pa.ListArray.from_arrays(edges, pa.array(band.reshape(-1).view(np.int64))),
                    }
                )

    return texts.mapInArrow(describe, "id long, content long, check long, size long, bands array<long>")


def _phrase_lists(texts: DataFrame) -> DataFrame:
    """Of each document: ``node`` and its phrases as numbers, the k-th repeat of one told from the others."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            _, all_bounds = text_buffer(batch.column("text"))
            for lo, hi in text_slices(all_bounds, _SLICE_BYTES):
                part = batch.slice(lo, hi - lo)
                data, bounds = text_buffer(part.column("text"))
                owner, keys, counts = phrases(data, bounds)
                order = np.argsort(owner, kind="stable")
                owner, keys, counts = owner[order], keys[order], counts[order]
                repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                numbers = mix(np.repeat(keys, counts) + repeat.astype(np.uint64) * np.uint64(mixed_seed(9)))
                size = np.bincount(owner, counts, len(part)).astype(np.int64)
                edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                content, _ = _contents(data, bounds)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "content": pa.array(content.view(np.int64)),
                        "size": pa.array(size),
                        "phrases": pa.ListArray.from_arrays(pa.array(edges), pa.array(numbers.view(np.int64))),
                    }
                )

    lists = texts.mapInArrow(listed, "id long, content long, size long, phrases array<long>")
    return lists.select(F.struct("id", "content", "size").alias("node"), "phrases")


def _verified(pairs: DataFrame, lists: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose multisets of phrases overlap enough."""
    left = lists.select(F.col("node").alias("a"), F.col("phrases").alias("phrases_a"))
    right = lists.select(F.col("node").alias("b"), F.col("phrases").alias("phrases_b"))
    both = F.size(F.array_intersect("phrases_a", "phrases_b"))
    joined = pairs.join(left, "a").join(right, "b").withColumn("both", both)
    return joined.filter(F.col("both") >= similarity * (F.col("a.size") + F.col("b.size") - F.col("both"))).select("a", "b")


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """One row per document: ``id``, ``content`` (a hash of its words, null if it has none), ``class_id`` and ``kept``.

    Documents are linked if the weighted Jaccard similarity of their runs of
    five words (lower-case words of letters and digits; a shorter text is one
    run) is at least ``similarity``. A class is all that links connect,
    directly or not; ``class_id`` is its smallest id, and ``kept`` marks the
    document that has it.

    Texts without words, null ones among them, are alike to none and kept. Rows
    that repeat an id count as documents of their own unless their words are
    the same too; rows without an id come before all others.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    described = scratch.saved(_described(texts, bands, band_rows))
    worded = described.filter("size > 0")
    node = F.struct("id", "content", "size")
    originals = worded.groupBy("content", "check").agg(
        F.min(F.struct(node.alias("node"), "bands")).alias("first")
    )
    originals = scratch.saved(originals.select("content", "check", "first.node", "first.bands"))

    in_bucket = originals.select(F.explode("bands").alias("bucket"), "node")
    shared = in_bucket.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    buckets = scratch.saved(in_bucket.join(shared.filter("leader != last").drop("last"), "bucket"))
    candidates = buckets.select("node.id").distinct()
    lists = scratch.saved(
        _phrase_lists(texts.join(candidates, texts.id.eqNullSafe(candidates.id), "left_semi"))
    )
    classes = _link(buckets, lists, similarity, scratch)
    scratch.drop(lists, buckets)

    joined = (
        described.join(originals.select("content", "check", "node"), ["content", "check"], "left")
        .join(classes, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    own = F.struct("id", "content", "size")
    return joined.select(
        "id",
        F.when(F.col("size") > 0, F.col("content")).alias("content"),
        F.when(F.col("size") > 0, F.col("root.id")).otherwise(F.col("id")).alias("class_id"),
        ((F.col("size") == 0) | (own == F.col("root"))).alias("kept"),
    )


def _link(buckets: DataFrame, lists: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of all candidates that are linked to a smaller one."""
    stars = buckets.filter("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    stars = scratch.saved(_verified(_plausible(stars, similarity), lists, similarity))
    classes = connected_components(stars, scratch)

    rest = buckets.select("bucket", "node").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    crowds = rest.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    rest = scratch.saved(rest.join(crowds.filter("least != most").select("bucket", "n"), "bucket"))

    few = rest.filter(F.col("n") <= _FEW)
    other = few.select("bucket", F.col("node").alias("b"), F.col("root").alias("other"))
    pairs = few.join(other, "bucket").filter("node < b AND root != other").select(F.col("node").alias("a"), "b")
    found = _verified(_plausible(pairs, similarity), lists, similarity)
    found = scratch.saved(found.union(_linked_in_tiles(rest.filter(F.col("n") > _FEW), lists, similarity)))
    return connected_components(stars.union(found), scratch)


def _plausible(pairs: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs whose numbers of phrases do not rule out the similarity."""
    a, b = F.col("a.size"), F.col("b.size")
    return pairs.filter(F.least(a, b) >= similarity * F.greatest(a, b)).distinct()


def _linked_in_tiles(members: DataFrame, lists: DataFrame, similarity: float) -> DataFrame:
    """Links between classes (``root``) that share a crowded bucket.

    The members of a bucket are dealt into tiles of a bounded size. Each pair
    of tiles is one small task that counts all common phrases by a matrix
    product and returns only links that join two classes.
    """
    tiles = F.ceil(F.col("n") / _TILE)
    own = members.withColumn("tile", F.pmod(F.xxhash64("node"), tiles))
    spread = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    spread = spread.select(
        "bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "root"
    ).join(lists, "node")

    def link(group: pa.Table) -> pa.Table:
        tile, low, high = group["tile"].to_numpy(), group["low"][0].as_py(), group["high"][0].as_py()
        rows, columns = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        listed = group["phrases"].combine_chunks()
        sizes = np.diff(listed.offsets.to_numpy())
        both = common_counts(listed.flatten().to_numpy(), sizes, rows, columns)
        alike = both >= similarity * (sizes[rows][:, None] + sizes[columns][None, :] - both)
        root = pa.array([str(r) for r in group["root"].to_pylist()]).dictionary_encode().indices.to_numpy()
        a, b = np.nonzero(alike & (root[rows][:, None] != root[columns][None, :]))
        a, b = rows[a], columns[b]
        _, first = np.unique(np.stack([root[a], root[b]], 1), axis=0, return_index=True)
        joined, kept = list(range(len(group))), []

        def top(x: int) -> int:
            while joined[x] != x:
                joined[x] = x = joined[joined[x]]
            return x

        for i in first:
            x, y = top(int(root[a[i]])), top(int(root[b[i]]))
            if x != y:
                joined[x] = y
                kept.append(i)
        return pa.table({"a": group["node"].take(pa.array(a[kept])), "b": group["node"].take(pa.array(b[kept]))})

    return spread.groupBy("bucket", "low", "high").applyInArrow(link, f"a {_NODE}, b {_NODE}")


def common_counts(flat: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many entries each list of ``rows`` has in common with each of ``columns``; no list repeats an entry."""
    _, entry, uses = np.unique(flat, return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)[uses[entry] > 1]
    entry = number[entry[uses[entry] > 1]]
    order = np.argsort(entry, kind="stable")
    owner, entry = owner[order], entry[order]
    both = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, int(entry[-1]) + 1 if len(entry) else 0, _VOCABULARY):
        own = slice(*np.searchsorted(entry, [low, low + _VOCABULARY]))
        has = np.zeros((len(sizes), _VOCABULARY), np.float32)
        has[owner[own], entry[own] - low] = 1
        both += has[rows] @ has[columns].T
    return both.astype(np.int64)


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with one left of each class of near duplicates."""
    classes = near_duplicate_classes(docs, id_column, text_column).filter("content is not null")
    gone = classes.filter(~F.col("kept")).select("id", "content").distinct()
    repeated = classes.filter("kept").groupBy("id", "content").count().filter("count > 1").select("id", "content")

    @F.arrow_udf("long")
    def content_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(contents, released(batches))

    def contents(texts: pa.Array) -> pa.Array:
        _, all_bounds = text_buffer(texts)
        found = [pa.array([], pa.int64())]
        for lo, hi in text_slices(all_bounds, _SLICE_BYTES):
            content, _ = _contents(*text_buffer(texts.slice(lo, hi - lo)))
            found.append(pa.array(content.view(np.int64), mask=content == 0))  # no words hash to 0
        return pa.concat_arrays(found)

    # Only texts go to Python; the documents stay where they are.
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")
    rows = docs.select(whole, content_of(docs[text_column]).alias("content"))
    identity = F.col("document").getField(id_column).cast("long")
    same = lambda other: identity.eqNullSafe(other["id"]) & (rows["content"] == other["content"])
    left = rows.join(gone, same(gone), "left_anti")
    if not repeated.isEmpty():  # the same words twice under one id
        own = F.when(F.col("content").isNull(), F.monotonically_increasing_id())
        left = left.withColumns({"id": identity, "own": own}).dropDuplicates(["id", "content", "own"])
    return left.select("document.*")


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the class of near duplicates it is in, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs).select(F.col("id").alias("doc_id"), "class_id", "kept")
