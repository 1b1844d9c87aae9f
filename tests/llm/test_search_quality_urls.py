"""Vector search against brute force, URL rules against stated verdicts, the quality model on held-out rows."""

import math

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kpisentry.llm.quality import document_quality_report, score_quality, train_quality_model
from kpisentry.llm.topk_search import integer_vectors, products, top_k
from kpisentry.llm.url_filter import SITE_RULES, SPAM_RULES, judge_urls


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0]), (302, [math.inf] * 4), (303, [math.nan] * 4), (None, [9.0] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, v array<double>")
    whole = table.select(F.col("vec_id").alias("id"), integer_vectors(F.col("v"), 1).alias("vector"))
    found = top_k(whole.filter("id % 50 = 0"), whole, 5, tile_rows=16)
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(int(a * b) for a, b in zip(vectors[q][1], v)), i) for i, v in vectors if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {(r.query_id, r.rank, r.id, r.score) for r in found.collect()} == want
    few = whole.filter("id < 3")
    assert top_k(few, few, 5).count() == 6
    assert top_k(few.limit(0), few, 5).count() == 0


def test_products_stay_exact_beyond_doubles():
    big = np.array([[1 << 30, 1]])
    assert products(big, big).tolist() == [[(1 << 60) + 1]]


def test_url_verdicts(spark):
    cases = {
        "http://a.ORG/x": ("a.org", "/x", "org/", "allow"),
        "https://www.example.org/es/1?q=/en/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/#a": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://cheap-pills.example.net/fr/": ("cheap-pills.example.net", "/fr/", None, "block"),
        "http://pills.example.org/": ("pills.example.org", "/", "org/", "allow"),
        "no address": ("", "", None, "allow"),
        "a://b://c": ("b:", "//c", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in [*cases, None]], "url string, rule string")
    judged = judge_urls(pages, SITE_RULES + SPAM_RULES)
    found = judged.collect()
    assert len(found) == len(cases) + 1 and all(r.rule == "own" for r in found)
    assert {r.url: tuple(r.judged) for r in found} == cases


def test_quality_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_quality_report(spark, tables).join(labels, "doc_id").filter("held_out").collect()
    right = [r for r in scored if r.predicted == r.quality]
    assert len(scored) > 500 and len(right) / len(scored) > 0.97


def test_quality_without_labels_or_text(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "fine words"), (None, "more")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(scored) == 4 and all(abs(r.score - 0.5) < 1e-6 and r.document.score == 1 for r in scored)


def test_pipeline_keeps_columns_and_good_documents(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter("quality = 1").select("doc_id").distinct()
    lost = docs.join(labels, "doc_id", "left_semi").join(good, "doc_id", "left_anti").count()
    assert good.columns == docs.columns and lost <= 3
    clean = corpus_pipeline.cut_benchmark_items(spark, corpus_pipeline.cut_repeated_passages(spark, docs, tables), tables)
    assert clean.columns == docs.columns and clean.count() == docs.count()
