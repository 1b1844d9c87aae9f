"""Toxicity scores on held-out labels, the clause grammar on stated clauses, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from kpisentry.llm.toxicity import ToxicityModel, document_toxicity_report, toxicity, train_toxicity_model

# A made-up model with two insults, for clauses made up below.
MODEL = ToxicityModel({"idiot": (50.0, 2.0), "scum": (40.0, 1.0)}, np.array([-2.0, 2.0, 0.0, 0.0]))


def test_clauses_are_judged_by_context():
    weights = {
        "What an idiot.": 2.0,
        "IDIOTS and scum": 3.0,
        "you absolute idiot": 3.0,
        "this is not an idiot": 0.6,
        "They wrote that the man there was an idiot": 1.0,
        "They wrote. An idiot!": 2.0,
        "no way; idiot": 2.0,
        "I will kill you": 4.0,
        "never kill them": 1.2,
        "kill the process": 0.0,
        "nidiot": 0.0,
        "all is well": 0.0,
        "": 0.0,
    }
    assert {t: round(MODEL.matched(t), 6) for t in weights} == weights
    assert MODEL.matched("fine words. " * 100_000 + "you idiot") == 3.0


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_toxicity_report(spark, tables).join(labels, "doc_id").filter("held_out").collect()
    toxic, flagged = [r for r in scored if r.toxic], [r for r in scored if r.predicted]
    hits = sum(r.toxic for r in flagged)
    assert len(scored) > 500 and hits / len(toxic) > 0.9 and hits / len(flagged) > 0.95


def test_odd_tables(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "fine words"), (None, "more"), (3, "fine words")])
    labels = spark.createDataFrame([(3, 0), (3, 0), (None, 1), (1, None), (2, 7)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = train_toxicity_model(docs, known)
        scores = docs.select(toxicity(spark, model, F.col("text")).alias("own")).collect()
        assert len(scores) == 5 and len({r.own for r in scores}) == 1
    assert docs.limit(0).select(toxicity(spark, model, F.col("text"))).count() == 0
