"""Remove passages that already occur earlier in the corpus.

A window of ``window`` words is a duplicate if the same words start earlier (in a
document of a smaller id, or further up in the same one), and every word in such a
window goes. Rows of the same id, or without one, are documents of their own; their
order is that of their groups and, in a group, of their texts.

What each document has in common with earlier places is given as *factors*, as in a
relative Lempel-Ziv parse: neighbouring windows whose earliest places follow each
other make one factor. Factors describe the copies; they are not extended greedily
and do not decide which words go.

Steps, each over groups of documents that fit a task:

1. Of each window, the smallest hash of a few consecutive words is its *anchor*
   (equal windows have equal anchors). Anchors seen in one group only are
   dropped: their windows have no copy in another group.
2. The windows left are indexed by hash with the first place of each group; the
   earliest place of all is sent back to the groups that have later ones.
3. Each group parses its documents with those places and its own.

A group sends each anchor and window once, so a passage that a third of all
documents share costs one row per group, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpisentry.llm.grouping import GROUP_BYTES, group_count, in_groups
from kpisentry.llm.words import (
    VISIBLE,
    Words,
    covered,
    find_words,
    release_memory,
    text_buffer,
    text_slices,
    window_hashes,
    window_starts,
)

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
# Words and hashes take many times the room of their text, so they exist for so many bytes at a time.
_SLICE_BYTES = 1 << 20
_LAST = np.iinfo(np.int64).max
# A place travels as its id and one number: the group, then the start in so many bits.
_START_BITS = 32

FACTORS = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("source_id", T.LongType()),
            T.StructField("source_start", T.LongType()),
        ]
    )
)


class _Documents:
    """A group's documents in order of id and text. Their words are found a few texts at a time."""

    def __init__(self, group: pa.Table):
        release_memory()  # what the group before has left
        ids = group["id"].fill_null(_LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        tied = np.diff(ids[order]) == 0
        if tied.any():
            tied = np.flatnonzero(np.append(tied, False) | np.insert(tied, 0, False))
            rows = pa.table({"id": ids[order[tied]], "text": group["text"].take(pa.array(order[tied]))})
            order[tied] = order[tied][pc.sort_indices(rows, [("id", "ascending"), ("text", "ascending")]).to_numpy()]
        self.table = group.take(pa.array(order))
        self.ids = ids[order]
        self.data, self.bounds = text_buffer(self.table["text"])

    def slices(self) -> Iterator[tuple[int, int, np.ndarray, Words]]:
        """Ranges of texts, each with the bounds of its texts and their words."""
        for lo, hi in text_slices(self.bounds, _SLICE_BYTES) or [(0, 0)]:
            bounds = self.bounds[lo : hi + 1] - self.bounds[lo]
            yield lo, hi, bounds, find_words(self.data[self.bounds[lo] : self.bounds[hi]], bounds, VISIBLE)


class _Windows:
    """The windows of some texts, in order of text and start."""

    def __init__(self, words: Words, size: int):
        self.hashes = words.hashes()
        self.at = np.flatnonzero(window_starts(words.firsts, size))
        self.keys = window_hashes(self.hashes, size)[self.at]

    def anchors(self, size: int) -> np.ndarray:
        """The smallest anchor hash inside each window."""
        least = window_hashes(self.hashes, min(ANCHOR_WORDS, size), seed=1)
        width, reach = 1, size - min(ANCHOR_WORDS, size) + 1
        while width < reach and len(least):
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        return least[self.at] if len(self.at) else least[:0]


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key comes first, in ascending order."""
    return np.sort(np.unique(keys, return_index=True)[1])


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64, copy=False))


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    one_space: bool = False,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """One row per document without the words of passages that occur earlier.

    A passage is a run of at least ``window`` words (runs of visible
    characters, taken unchanged). Which words go is judged on the input, not on
    what is left. Returns ``id``, ``text`` (what is left), ``n_words``,
    ``n_removed``, ``factors`` (the parse: word ``start``, ``length`` and the
    source's id and start) and ``others`` (the input's other columns).

    With ``one_space`` the words left are joined by single spaces; else the
    white space of the text is kept and untouched texts come back as they were.

    Null and empty texts have no words and come back empty. Of rows that repeat
    an id each is a document of its own, so only one keeps a passage that they
    share. The same holds for rows without an id, which come after all others.
    """
    parts = group_count(docs, text_column, group_bytes)
    grouped = in_groups(docs, id_column, text_column, parts, carry=True)

    def anchors(group: pa.Table) -> pa.Table:
        slices = _Documents(group).slices()
        least = np.unique(np.concatenate([np.unique(_Windows(words, window).anchors(window)) for *_, words in slices]))
        part = np.full(len(least), group["part"][0].as_py(), np.int64)
        return pa.table({"part": _longs(part), "anchor": _longs(least)})

    by_anchor = Window.partitionBy("anchor")
    shared = (
        grouped.groupBy("part")
        .applyInArrow(anchors, "part long, anchor long")
        .withColumn("shared", F.min("part").over(by_anchor) != F.max("part").over(by_anchor))
        .filter("shared")
        .select("part", "anchor")
    )

    def places(group: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(group) or not len(anchors):
            return pa.table({k: pa.array([], pa.int64()) for k in ("key", "check", "id", "place")})
        docs = _Documents(group)
        wanted = np.sort(anchors["anchor"].to_numpy().view(np.uint64))
        found = []
        for lo, _, _, words in docs.slices():
            w = _Windows(words, window)
            least = w.anchors(window)
            hit = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, least), len(wanted) - 1)] == least)
            hit = hit[_first_of_each(w.keys[hit])]
            at = w.at[hit]
            text = np.searchsorted(words.firsts, at, "right") - 1
            check = window_hashes(w.hashes, window, seed=2)[at] >> np.uint64(32)
            found.append((w.keys[hit], check, docs.ids[lo + text], at - words.firsts[text]))
        keys, check, ids, start = map(np.concatenate, zip(*found))
        first = _first_of_each(keys)  # neighbouring places compress well in the shuffle
        return pa.table(
            {
                "key": _longs(keys[first]),
                "check": _longs(check[first]),
                "id": _longs(ids[first]),
                "place": _longs(start[first] | group["part"][0].as_py() << _START_BITS),
            }
        )

    by_key = Window.partitionBy("key", "check")
    part_in = lambda place: F.shiftright(place, _START_BITS)
    earlier = (
        grouped.groupBy("part")
        .cogroup(shared.groupBy("part"))
        .applyInArrow(places, "key long, check long, id long, place long")
        .withColumn("source", F.min(F.struct("id", "place")).over(by_key))
        .filter(part_in("source.place") != part_in("place"))
        .select(
            part_in("place").alias("part"),
            "key",
            F.col("source.id").alias("source_id"),
            F.col("source.place").bitwiseAND((1 << _START_BITS) - 1).alias("source_start"),
        )
    )

    def parse(group: pa.Table, sources: pa.Table) -> pa.Table:
        docs = _Documents(group)
        keys, counts = [], []
        for *_, words in docs.slices():
            keys.append(_Windows(words, window).keys)
            counts.append(np.maximum(words.counts - window + 1, 0))
        # The windows of a text start at its first word, its second and so on.
        firsts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        keys, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        copied = np.ones(len(place), bool)
        copied[first] = False
        elsewhere = np.full(len(first), -1)
        if len(sources) and len(first):
            at = np.searchsorted(keys, sources["key"].to_numpy().view(np.uint64))
            elsewhere[at] = np.arange(len(at))
            copied[first[at]] = True
        del keys
        copied = np.flatnonzero(copied)
        source, elsewhere = first[place[copied]], elsewhere[place[copied]]
        del first, place
        text = np.searchsorted(firsts, source, "right") - 1
        source_id, source_start = docs.ids[text], source - firsts[text]
        other = elsewhere >= 0
        source_id[other] = sources["source_id"].to_numpy()[elsewhere[other]]
        source_start[other] = sources["source_start"].to_numpy()[elsewhere[other]]
        parsed = []
        for lo, hi, bounds, words in docs.slices():
            own = slice(*np.searchsorted(copied, firsts[[lo, hi]]))
            text = np.searchsorted(firsts, copied[own], "right") - 1
            at = words.firsts[text - lo] + copied[own] - firsts[text]
            rows = docs.table.slice(lo, hi - lo)
            parsed.append(_parsed(rows, bounds, words, at, text - lo, source_id[own], source_start[own], window, one_space))
        return pa.concat_tables(parsed)

    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("factors", FACTORS),
            T.StructField("others", grouped.schema["others"].dataType),
        ]
    )
    return grouped.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(parse, schema)


def _parsed(rows: pa.Table, bounds, words: Words, at, text, source_id, source_start, window: int, one_space: bool) -> pa.Table:
    """The result for some documents, whose copied windows start at the words ``at``."""
    gone = covered(at, window, len(words.starts))
    removed = np.concatenate([[0], np.cumsum(gone)])[words.firsts]
    new = np.ones(len(at), bool)
    new[1:] = (
        (np.diff(at) != 1) | (np.diff(text) != 0) | (np.diff(source_id) != 0) | (np.diff(source_start) != 1)
    )
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(at))) + window - 1
    factors = pa.StructArray.from_arrays(
        [
            _longs(at[heads] - words.firsts[text[heads]]),
            _longs(lengths),
            pa.array(source_id[heads], mask=source_id[heads] == _LAST),
            _longs(source_start[heads]),
        ],
        names=["start", "length", "source_id", "source_start"],
    )
    offsets = np.searchsorted(text[heads], np.arange(len(rows) + 1))
    kept = kept_texts(words, bounds, gone, one_space)
    return pa.table(
        {
            "id": rows["id"],
            "text": kept,
            "n_words": _longs(words.counts),
            "n_removed": _longs(np.diff(removed)),
            "factors": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), factors),
            "others": rows["others"],
        }
    )


def kept_texts(words: Words, bounds: np.ndarray, gone: np.ndarray, one_space: bool) -> pa.Array:
    """The texts without the words flagged in ``gone``.

    With ``one_space`` the words left are joined by one space. Else a word goes
    together with what follows it up to the next word, and the rest stays.
    """
    n, data = len(words.data), words.data
    if one_space:
        left = np.flatnonzero(~gone)
        text = np.searchsorted(words.firsts, left, "right") - 1
        last = np.ones(len(left), bool)
        last[:-1] = text[1:] != text[:-1]
        data = data.copy()
        data[words.ends[left[~last]]] = 0x20
        keep = covered(words.starts[left], words.ends[left] - words.starts[left] + ~last, n)
    else:
        left = np.flatnonzero(gone)
        text_end = np.repeat(bounds[1:], words.counts)
        following = np.minimum(np.append(words.starts[1:], n), text_end)
        keep = ~covered(words.starts[left], following[left] - words.starts[left], n)
    offsets = np.concatenate([[0], np.cumsum(keep)])[bounds]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, buffers[1], buffers[2]).cast(pa.string())


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage of 20 words or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, one_space=True).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "factors",
    )
