"""Score the toxicity of texts with a weighted finite-state pattern grammar.

An automaton over letters finds the words of a text that begin with a known
insult or threat; the insults and their weights are learnt from labelled
documents. Only the clauses around such words are read further. There a grammar
judges each match by its context: small automata follow negation, reported speech
and whom the clause addresses, and are composed into one machine over word classes.
"you idiot" weighs more than "idiot", and "they said he is no idiot" much less; a
threat counts only with somebody it is aimed at. What the matched clauses of a text
add up to, set against its length, gives the score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.llm.quality import held_out
from kpisentry.llm.scratch import Scratch

TRAINING_ROWS = 16_000
TOXIC_SCORE = 0.5
MOST_INSULTS = 5_000
# An insult is used only where labels support it: a log-likelihood ratio, and how many times likelier it is in toxic texts.
LEAST_EVIDENCE = 30.0
LEAST_RATIO = 4.0

# Word classes besides insults, in English, German, French and Spanish.
TARGETS = "you your yours he him she her they them du dich dir ihr euch er sie tu toi te vous il elle eux tú ti usted él ella ellos".split()
NEGATIONS = "not no never neither nor without nicht kein keine keinen nie niemals ohne pas jamais sans ni nunca jamás sin".split()
REPORTS = "said says wrote writes called calls claimed quoted sagte schrieb nannte zitierte disait écrivait appelait dijo escribió llamó".split()
THREATS = "kill hurt strangle stab shoot töten umbringen verletzen erschießen tuer frapper étrangler matar golpear apuñalar".split()

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_STEM_LETTERS = range(4, 13)


def _fading(symbol: str, reach: int) -> dict[tuple[int, str], int]:
    """An automaton that is on (state above 0) for ``reach`` words after ``symbol``."""
    return {(s, c): reach if c == symbol else max(0, s - 1) for s in range(reach + 1) for c in "intrk."}


def _lasting(symbol: str) -> dict[tuple[int, str], int]:
    """An automaton that stays on for the rest of the clause after ``symbol``."""
    return {(s, c): int(s or c == symbol) for s in (0, 1) for c in "intrk."}


def compose(*machines: dict[tuple[int, str], int]) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The machine that runs all ``machines`` (state, symbol) -> state side by side, from state 0 of each."""
    start = (0,) * len(machines)
    table, open_ = {}, [start]
    while open_:
        state = open_.pop()
        for symbol in "intrk.":
            following = tuple(m[s, symbol] for m, s in zip(machines, state))
            table[state, symbol] = following
            if following != start and not any(following == s for s, _ in table) and following not in open_:
                open_.append(following)
    return table


# Symbols: i insult, n negation, t target, r report, k threat, . any other word.
CLAUSES = compose(_fading("n", 3), _fading("t", 4), _lasting("r"), _fading("k", 3))
NEGATED, REPORTED, TARGETED, THREAT = 0.3, 0.5, 1.5, 4.0


def clause_weight(words: Iterable[tuple[str, float]]) -> float:
    """Weight of one clause given as (symbol, weight of the insult) per word."""
    state, total = (0, 0, 0, 0), 0.0
    for symbol, weight in words:
        negated, addressed, reported, threatened = state
        if symbol == "i":
            total += weight * (NEGATED if negated else 1) * (REPORTED if reported else 1) * (TARGETED if addressed else 1)
        elif symbol == "t" and threatened:
            total += THREAT * (NEGATED if negated else 1) * (REPORTED if reported else 1)
        state = CLAUSES[state, symbol]
    return total


@dataclass
class ToxicityModel:
    """``insults`` maps the beginning of a word to (evidence, weight). ``weights`` turn what
    :meth:`describe` says of a text into log odds."""

    insults: dict[str, tuple[float, float]]
    weights: np.ndarray

    def __getstate__(self) -> tuple:
        return self.insults, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.insults, self.weights = state

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for stem in {*self.insults, *THREATS}:
            finder.add_word(stem, len(stem))
        finder.make_automaton()
        return finder

    @cached_property
    def _classes(self) -> dict[str, str]:
        return {w: s for s, words in zip("tnrk", (TARGETS, NEGATIONS, REPORTS, THREATS)) for w in words}

    def _symbol(self, word: str) -> tuple[str, float]:
        found = [self.insults[word[:n]] for n in _STEM_LETTERS if word[:n] in self.insults and n <= len(word)]
        return ("i", max(found)[1]) if found else (self._classes.get(word, "."), 0.0)

    def matched(self, text: str) -> float:
        """What the matched clauses of a text add up to."""
        text, total, done = text.lower(), 0.0, 0
        for last, size in self._finder.iter(text):
            first = last - size + 1
            if first < done or (first and text[first - 1].isalpha()):
                continue
            begin = max(text.rfind(end, done, first) for end in ".!?;\n") + 1 or done
            end = _CLAUSE_END.search(text, last)
            done = end.start() if end else len(text)
            total += clause_weight(self._symbol(w[0]) for w in _WORD.finditer(text, begin, done))
        return total

    def describe(self, text: str) -> tuple[float, ...]:
        total = self.matched(text)
        return 1.0, np.log1p(total), np.log1p(1000 * total / (len(text) + 100)), np.log1p(len(text)) / 10

    def score(self, texts: pa.Array) -> pa.Array:
        rows = np.array([self.describe(t.as_py() or "") for t in texts]).reshape(-1, 4)
        return pa.array(1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30))))


def _fitted(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps it defined."""
    weights, penalty = np.zeros(rows.shape[1]), np.diag([1e-6] + [1e-2] * (rows.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + penalty, slope)
    return weights


def _distinct_words(texts: pa.Array) -> pa.Array:
    """The distinct words of each text, and the smallest and largest hash of three consecutive ones."""
    rows = []
    for text in texts:
        words = _WORD.findall(text.as_py().lower())
        runs = {zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))} if words else {None}
        rows.append({"words": sorted(set(words)), "low": min(runs), "high": max(runs)})
    return pa.array(rows, pa.struct([("words", pa.list_(pa.string())), ("low", pa.int64()), ("high", pa.int64())]))


def learn_insults(sample: DataFrame) -> dict[str, tuple[float, float]]:
    """Beginnings of words that are far commoner in toxic texts, with their evidence and weight (log of the ratio).

    ``sample`` has ``text`` and ``label`` (1: toxic). Each distinct word of a text
    counts once. Near copies of a text count as one, or the chance words of a
    copied toxic text would look like insults: texts that share the smallest or
    the largest hash of three consecutive words are taken for copies.
    """
    distinct_words = F.arrow_udf(_distinct_words, "words array<string>, low long, high long")
    texts = sample.select("label", distinct_words("text").alias("found")).select("label", "found.*")
    for end in ("low", "high"):
        texts = texts.filter(f"{end} is not null").dropDuplicates([end])
    counted = texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all")
    )
    stems = F.transform(F.array(*[F.lit(n) for n in _STEM_LETTERS]), lambda n: F.when(F.length("word") >= n, F.left("word", n)))
    counted = counted.select(F.explode(F.array_compact(stems)).alias("stem"), "toxic", "all").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    totals = texts.agg(F.sum(F.col("label") * F.size("words")), F.sum(F.size("words"))).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}
    share = totals[0] / totals[1]
    clean = F.col("all") - F.col("toxic")
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = (F.col("toxic") + 0.5) / (clean + 0.5) * F.lit((1 - share) / share)
    evidence = 2 * (term(F.col("toxic"), F.col("all") * share) + term(clean, F.col("all") * (1 - share)))
    found = counted.select("stem", evidence.alias("evidence"), F.log(ratio).alias("weight")).filter(
        (F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") >= float(np.log(LEAST_RATIO)))
    )
    best = found.orderBy(F.desc("evidence"), F.length("stem").desc(), "stem").limit(MOST_INSULTS)
    return {r.stem: (r.evidence, r.weight) for r in best.collect()}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Learn insults and weights from at most ``most_rows`` labelled documents that are not held out.

    The sample is drawn by a hash of the id, one document per id. Labels other
    than 0 and 1 are left out. Without labels of both kinds every text gets the
    share of toxic ones (0.5 if there are none).
    """
    usable = labels.filter(F.col(label_column).isin(0, 1) & ~held_out(F.col(id_column)))
    chosen = (
        usable.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
        .groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
    )
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.saved(texts.join(F.broadcast(chosen), "id"))
    model = ToxicityModel(learn_insults(sample), np.zeros(4))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def describe(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.describe(t.as_py()) for t in text], pa.list_(pa.float64()))

    # A repeated id may stand on any number of rows; the least description of each is enough to learn from.
    rows = sample.select("id", "label", describe("text").alias("row")).groupBy("id", "label").agg(F.min("row").alias("row")).collect()
    scratch.drop(sample)
    target = np.array([r.label for r in rows], float)
    if len(np.unique(target)) < 2:
        share = np.clip(target.mean() if len(target) else 0.5, 0.01, 0.99)
        model.weights[0] = np.log(share / (1 - share))
    else:
        model.weights = _fitted(np.array([r.row for r in rows]), target)
    return model


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score of a text from 0 to 1 (higher: likelier toxic). Whole texts are read; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return shared.value.score(texts)

    return score(text)


def document_toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a toxicity score learnt from the labels, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
