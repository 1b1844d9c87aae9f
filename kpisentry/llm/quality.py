"""Score the quality of texts with a factorisation machine.

A text is described by its hashed words and by its structure: shares of kinds
of characters, lengths, and how often words, phrases and lines repeat, each cut
into steps. The model weighs every feature and, through a short vector per
feature, every pair of features; the sum over all pairs takes linear time, as
half of (square of the sum - sum of the squares). It is trained on a bounded
sample of labelled documents, small enough to be sent to every executor, and
scores whole texts where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.llm.decontamination import normalised_words
from kpisentry.llm.words import VISIBLE, byte_class, find_words, released, text_buffer, text_slices, window_hashes, window_starts

TRAINING_ROWS = 16_000
ACCEPTED_SCORE = 0.3
WORD_BITS = 16
STEPS = 16
RANK = 8
EPOCHS = 12
_LEAST_STEPS = 500
_MOST_IN_BATCH = 256
_SLICE_BYTES = 1 << 20
_LINES = byte_class(b"\n")


def _flags(chars: bytes) -> np.ndarray:
    return ~byte_class(chars)


_KINDS = (
    _flags(bytes(range(ord("A"), ord("Z") + 1))),
    _flags(bytes(range(ord("0"), ord("9") + 1))),
    _flags(b".,;:?'\"-"),
    _flags(b"!"),
    _flags(b"|/\\<>[]{}=_~^`"),
    _flags(b"@#$%&*+"),
    _flags(b"\n"),
    _flags(bytes(range(0x80, 0x100))),
)


def _share(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of flagged entries in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]) / np.maximum(1, np.diff(bounds))


def _distinct(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Share of entries that do not repeat an earlier one of the same text."""
    text = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    _, first = np.unique(hashes ^ text * np.uint64(0x9E3779B97F4A7C15), return_index=True)
    new = np.zeros(len(hashes), bool)
    new[first] = True
    return _share(new, firsts)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and the bounds of each text's own among them."""
    n = len(bounds) - 1
    words = normalised_words(data, bounds)
    hashes, firsts = words.hashes(), words.firsts
    raw, lines = find_words(data, bounds, VISIBLE), find_words(data, bounds, _LINES)
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = hashes[1:] == hashes[:-1]
    fits = window_starts(firsts, 5)
    phrases = window_hashes(hashes, 5)[fits[: max(0, len(hashes) - 4)]]
    log = lambda x, most: np.log1p(x) / np.log1p(most)
    shares = [np.sqrt(_share(kind[data], bounds)) for kind in _KINDS] + [
        log(words.counts, 20_000),
        log(np.diff(bounds) / np.maximum(1, raw.counts), 60),
        log(np.diff(bounds) / np.maximum(1, lines.counts), 5_000),
        np.sqrt(_share(repeats, firsts)),
        _distinct(hashes, firsts),
        _distinct(phrases, np.concatenate([[0], np.cumsum(fits)])[firsts]),
        _distinct(lines.hashes(), lines.firsts),
    ]
    steps = np.minimum(np.stack(shares, 1) * STEPS, STEPS - 1).astype(np.int64)
    structure = (1 << WORD_BITS) + np.arange(len(shares)) * STEPS + steps

    text = words.text_of_word()
    keys = np.unique(text << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    counts = np.bincount(keys >> WORD_BITS, minlength=n)
    owner = np.concatenate([keys >> WORD_BITS, np.repeat(np.arange(n), len(shares))])
    order = np.argsort(owner, kind="stable")
    index = np.concatenate([keys & (1 << WORD_BITS) - 1, structure.reshape(-1)])[order]
    value = np.concatenate([1 / np.sqrt(counts[keys >> WORD_BITS]), np.full(structure.size, 0.5)])[order]
    return index.astype(np.int32), value.astype(np.float32), np.concatenate([[0], np.cumsum(counts + len(shares))])


N_FEATURES = (1 << WORD_BITS) + (len(_KINDS) + 7) * STEPS


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw score of each text, and its sums of factors."""
        own = self.factors[index] * value[:, None]
        total = np.add.reduceat(own, bounds[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", own, own), bounds[:-1])
        linear = np.add.reduceat(self.weights[index] * value, bounds[:-1])
        return self.bias + linear + 0.5 * ((total * total).sum(1) - squares), total

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each text is of good quality."""
        if len(bounds) < 2:
            return np.zeros(0)
        return _sigmoid(self.sums(*features(data, bounds))[0].astype(np.float64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Train on (feature numbers, values) of texts by gradient steps scaled per feature (Adagrad)."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(N_FEATURES, np.float32),
        rng.normal(0, 0.02, (N_FEATURES, RANK)).astype(np.float32),
    )
    if len(np.unique(labels)) < 2:
        model.factors[:] = 0
        return model
    seen = np.full((N_FEATURES, RANK + 1), 1e-4, np.float32)
    size = min(_MOST_IN_BATCH, max(16, len(texts) // 10))
    for _ in range(max(EPOCHS, _LEAST_STEPS * size // len(texts))):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), size):
            batch = order[lo : lo + size]
            sizes = np.array([len(texts[i][0]) for i in batch])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            index, value = (np.concatenate([texts[i][j] for i in batch]) for j in (0, 1))
            raw, total = model.sums(index, value, bounds)
            error = np.repeat((_sigmoid(raw) - labels[batch]) / len(batch), sizes).astype(np.float32) * value
            used, place = np.unique(index, return_inverse=True)
            slopes = np.empty((len(index), RANK + 1), np.float32)
            slopes[:, 0] = error
            slopes[:, 1:] = error[:, None] * (np.repeat(total, sizes, axis=0) - model.factors[index] * value[:, None])
            step = np.stack([np.bincount(place, slopes[:, j], len(used)) for j in range(RANK + 1)], 1)
            step[:, 0] += 1e-6 * model.weights[used]
            step[:, 1:] += 1e-5 * model.factors[used]
            seen[used] += step * step
            step = 0.1 * step / np.sqrt(seen[used])
            model.weights[used] -= step[:, 0]
            model.factors[used] -= step[:, 1:]
            model.bias -= 0.05 * float((_sigmoid(raw) - labels[batch]).mean())
    return model


def held_out(identity: Column) -> Column:
    """One document in five, chosen by its id alone, is never trained on; rows without an id neither."""
    return F.crc32(F.coalesce(identity.cast("string"), F.lit(""))) % 5 == 0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    most_rows: int = TRAINING_ROWS,
) -> FactorisationMachine:
    """Fit on at most ``most_rows`` labelled documents that are not held out.

    The sample is drawn by a hash of the id. Its labels are sent to the
    executors and only its features come back, so both are bounded. Labels
    other than 0 and 1 are left out. Without labels of both kinds the model
    returns the share of good ones (0.5 if there are none).
    """
    usable = labels.filter(F.col(label_column).isin(0, 1) & ~held_out(F.col(id_column)))
    sample = (
        usable.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_rows)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            _, all_bounds = text_buffer(batch.column("text"))
            for lo, hi in text_slices(all_bounds, _SLICE_BYTES):
                part = batch.slice(lo, hi - lo)
                index, value, bounds = features(*text_buffer(part.column("text")))
                cuts = list(zip(bounds[:-1], bounds[1:]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "label": part.column("label"),
                        "index": pa.array([index[a:b].tobytes() for a, b in cuts], pa.binary()),
                        "value": pa.array([value[a:b].tobytes() for a, b in cuts], pa.binary()),
                    }
                )

    labelled = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).join(F.broadcast(sample), "id")
    rows = labelled.mapInArrow(describe, "id long, label int, index binary, value binary").toArrow().sort_by("id")
    texts = [
        (np.frombuffer(i, np.int32), np.frombuffer(v, np.float32))
        for i, v in zip(rows["index"].to_pylist(), rows["value"].to_pylist())
    ]
    return fit(texts, rows["label"].to_numpy().astype(np.float64))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, text_column: str = "text", columns: list[str] | None = None
) -> DataFrame:
    """The documents as a struct ``document`` (of all columns, or of ``columns``), with their
    ``score`` from 0 to 1 (higher: better).

    Every row is scored over its whole text; null texts count as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(scores, released(batches))

    def scores(texts: pa.Array) -> pa.Array:
        _, all_bounds = text_buffer(texts)
        slices = text_slices(all_bounds, _SLICE_BYTES)
        found = [shared.value.scores(*text_buffer(texts.slice(lo, hi - lo))) for lo, hi in slices]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    # Only texts go to Python; the documents stay where they are.
    document = F.struct(*[docs[f"`{c}`"] for c in columns or docs.columns]).alias("document")
    return docs.select(document, score(docs[text_column]).alias("score"))


def document_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a quality score learnt from the labels, and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model, columns=["doc_id"]).select(
        "document.doc_id",
        held_out(F.col("document.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
