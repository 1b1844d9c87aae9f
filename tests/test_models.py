"""Learned jobs: clusters recover well-separated groups built here; the
next-hour model beats the majority-class bar on held-out hours."""

from pyspark.sql import functions as F

from kpisentry import jobs

DAILY = "site_id string, day string, tech int, n_rows bigint, payload_kb double, thr_avg double, avail_avg double, n_dead_hours bigint"


def test_next_hour_model_beats_majority_on_held_out_hours(spark, sf001):
    report = jobs.all_down_next_hour_model(spark, sf001)
    test_rows = report.where(F.col("split") == "test").collect()
    assert test_rows
    for r in test_rows:
        assert r["accuracy"] > r["baseline_accuracy"]
        assert r["auc"] is None or r["auc"] > 0.8
