"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of the other tables) and returns
what the next one gets. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.llm.decontamination import cut_benchmark_passages
from kpisentry.llm.near_dedup import drop_near_duplicates
from kpisentry.llm.packing import TOKENIZER_FILE, pack_sequences
from kpisentry.llm.quality import ACCEPTED_SCORE, score_quality, train_quality_model
from kpisentry.llm.scratch import Scratch
from kpisentry.llm.substring_dedup import remove_repeated_passages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. Empty and null texts are scored like any other."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).filter(F.col("score") >= ACCEPTED_SCORE).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier in the corpus. No document goes."""
    return _as_documents(remove_repeated_passages(docs), docs)


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items. No document goes."""
    return _as_documents(cut_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_sequences(docs, tokenizer).withColumnRenamed("id", "doc_id")


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the changed text and its length."""
    own = {"doc_id": F.col("id").cast(docs.schema["doc_id"].dataType), "text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        own["n_chars"] = F.when(F.col("others.n_chars").isNotNull(), length)
    return changed.select(*[own.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_items),
    ("sequence packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is one row per packed piece of a document."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.saved(stage(spark, docs, sf_dir))
    return docs
