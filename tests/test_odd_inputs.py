"""Single odd values and table layouts, stated by hand; all rows are made up."""

import datetime

from pyspark.sql import functions as F

from kpisentry import jobs
from kpisentry.functions.values import hour_start, parse_number
from kpisentry.plans.current_table import merge_into_current, read_current
from kpisentry.session import work_dir
from kpisentry.streaming.landing import LANDING_SCHEMA


def test_streams_read_a_folder_like_a_file(spark, sf0001):
    folder = work_dir(spark, "folder-tables")
    for name in ("kpi_hourly", "site_register", "deactivated_entities", "unsync_matrix", "kpi_catalogue"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (
        jobs.streaming_kpi_findings,
        jobs.streaming_site_coverage,
        jobs.streaming_down_site_counts,
        jobs.late_file_alerts,
        jobs.incremental_export_ingest,
    ):
        from_file, from_folder = job(spark, sf0001), job(spark, folder)
        assert from_file.count() == from_folder.count() > 0
        assert from_file.exceptAll(from_folder).isEmpty()


def test_white_space_around_numbers(spark):
    rows = spark.createDataFrame([("\t12",), ("1,200\r\n",), (" 3 ",), ("1\n2",)], "v string")
    assert [r[0] for r in rows.select(parse_number("v")).collect()] == [12.0, 1200.0, 3.0, None]


def test_impossible_hours_name_no_instant(spark):
    keys = ["2023-05-01 23:00:00", "2023-05-01 24:00:00", "2023-02-30 01:00:00", "2023-05-01 01:00:00\n"]
    found = spark.createDataFrame([(k,) for k in keys], "k string").select(F.unix_timestamp(hour_start("k"))).collect()
    first = datetime.datetime(2023, 5, 1, 23, tzinfo=datetime.timezone.utc).timestamp()
    assert [r[0] for r in found] == [first, None, None, None]


def test_outages_survive_an_impossible_hour(spark, sf0001):
    folder = work_dir(spark, "odd-hour-tables")
    table = spark.read.parquet(f"{sf0001}/kpi_hourly.parquet")
    odd = table.limit(1).withColumn("hour_key", F.lit("2023-05-01 24:00:00"))
    table.unionByName(odd).write.parquet(f"{folder}/kpi_hourly.parquet")
    spark.read.parquet(f"{sf0001}/kpi_catalogue.parquet").write.parquet(f"{folder}/kpi_catalogue.parquet")
    assert jobs.outage_episodes(spark, folder).exceptAll(jobs.outage_episodes(spark, sf0001)).isEmpty()


def test_rows_with_odd_hour_keys_survive_later_merges(spark):
    table = work_dir(spark, "current")
    for site, key in (("A0001", ""), ("A0002", ""), ("A0003", "1/5/2023 x=y"), ("A0004", "2023-05-01 01:00:00"), ("A0005", "2023-05-01 02:00:00")):
        values = {"source_file": "f", "line_no": 3, "hour_key": key, "site": site, "received_at": datetime.datetime(2023, 5, 1)}
        row = [tuple(values.get(f.name) for f in LANDING_SCHEMA)]
        merge_into_current(spark, spark.createDataFrame(row, LANDING_SCHEMA), table)
    assert sorted(r.site for r in read_current(spark, table).collect()) == ["A0001", "A0002", "A0003", "A0004", "A0005"]
