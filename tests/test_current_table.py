"""The current site-hour table: merges in any order, split or repetition give
the reference result."""

import os
import tempfile

from pyspark.sql import functions as F

from kpisentry.operators.reports_sql import EXPORT_UPSERT_SITE_HOUR_SQL
from kpisentry.plans.current_table import merge_into_current, read_current
from kpisentry.sources.exports import drop_malformed_rows
from tests.conftest import assert_same_rows, duck


def _batches(spark, odd):
    rows = drop_malformed_rows(spark.read.parquet(f"{odd}/kpi_hourly.parquet"))
    bucket = F.abs(F.xxhash64("source_file", "line_no")) % 3
    return [rows.where(bucket == i) for i in range(3)]


def test_merge_in_one_batch(spark, odd):
    table = os.path.join(tempfile.mkdtemp(prefix="current-"), "t")
    merge_into_current(spark, drop_malformed_rows(spark.read.parquet(f"{odd}/kpi_hourly.parquet")), table)
    assert_same_rows(read_current(spark, table), duck(odd), EXPORT_UPSERT_SITE_HOUR_SQL)


def test_merge_order_split_and_repeats_do_not_matter(spark, odd):
    a, b, c = _batches(spark, odd)
    table = os.path.join(tempfile.mkdtemp(prefix="current-"), "t")
    for batch in (c, a, c, b, a):
        merge_into_current(spark, batch, table)
    assert_same_rows(read_current(spark, table), duck(odd), EXPORT_UPSERT_SITE_HOUR_SQL)
