"""File round trips: export CSV dialect."""

import os
import tempfile

from kpisentry.sources.csv_exports import export_csv_roundtrip, read_export_csv
from kpisentry.sources.exports import drop_malformed_rows
from kpisentry.sources.sources_sql import EXPORT_CSV_ROUNDTRIP_SQL
from tests.conftest import assert_same_rows, duck


def test_export_csv_roundtrip(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "files")
    rows = drop_malformed_rows(spark.read.parquet(f"{odd}/kpi_hourly.parquet"))
    assert_same_rows(export_csv_roundtrip(spark, rows, out), duck(odd), EXPORT_CSV_ROUNDTRIP_SQL)


def test_reader_aligns_layouts_and_skips_banner(spark):
    root = tempfile.mkdtemp(prefix="csv-layouts-")
    # Two made-up export files with different banners and column orders.
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("Report generated by exporter A\nline_no,site,thr_2g\n3,A0001,\"1,234.5\"\n4,A0002,\n")
    with open(os.path.join(root, "b.csv"), "w") as f:
        f.write("Exporter B banner\nthr_2g,line_no,site,avail_2g\n7,3,B0001,99\n")
    got = sorted(
        tuple(r)
        for r in read_export_csv(root, spark)
        .select("source_file", "line_no", "site", "thr_2g", "avail_2g")
        .collect()
    )
    assert got == [
        ("a.csv", "3", "A0001", "1,234.5", None),
        ("a.csv", "4", "A0002", None, None),
        ("b.csv", "3", "B0001", "7", "99"),
    ]


def test_exporter_headers_are_canonicalised(spark):
    from kpisentry.sources.csv_exports import read_kpi_csv, union_by_name

    root = tempfile.mkdtemp(prefix="csv-headers-")
    # A made-up export file in the exporter's own header names.
    with open(os.path.join(root, "kpi_R01N_2023050107_r1.csv"), "w") as f:
        f.write(
            "Hourly KPI report\n"
            "Time,SITE,2G_EGPRS_LLC_THROUGHPUT_IR(Kbps),3G Cell_Avail_Sys_IR(%),EXTRA\n"
            '2023-05-01 07:00:00,A0123_TOWN,"1,234.5",99,x\n'
        )
    df = read_kpi_csv(root, spark)
    r = df.first()
    assert (r["hour_key"], r["site"], r["thr_2g"], r["avail_3g"], r["EXTRA"]) == (
        "2023-05-01 07:00:00",
        "A0123_TOWN",
        "1,234.5",
        "99",
        "x",
    )
    both = union_by_name([df.select("site", "thr_2g"), df.select("site", "avail_3g")])
    assert both.count() == 2 and set(both.columns) == {"site", "thr_2g", "avail_3g"}


def test_values_keep_line_breaks_quotes_and_spaces(spark):
    from kpisentry.streaming.landing import LANDING_SCHEMA

    # Made-up lines whose values are hard to carry through a CSV file.
    sites = ["A0001\nTOWN", "A0002\r\n", 'say "A0003", twice', "  A0004 ", "\\", '"', "", None]
    cells = {"thr_2g": "1,234.5", "avail_4g": "N/A"}
    rows = spark.createDataFrame(
        [tuple(({"source_file": "f", "line_no": i, "site": s} | cells).get(c) for c in LANDING_SCHEMA.names) for i, s in enumerate(sites)],
        LANDING_SCHEMA,
    )
    for given, want in ((rows, sites), (rows.limit(0), [])):
        back = export_csv_roundtrip(spark, given, os.path.join(tempfile.mkdtemp(prefix="csv-"), "files"))
        got = [(r.source_file, r.line_no, r.site, r.thr_2g, r.avail_4g, r.thr_4g) for r in back.orderBy("line_no").collect()]
        assert got == [("f", i, s or None, "1,234.5", "N/A", None) for i, s in enumerate(want)]


def test_files_with_odd_beginnings(spark):
    root = tempfile.mkdtemp(prefix="csv-odd-")
    # Made-up files: an empty banner, Windows line ends, a byte order mark, no data, nothing at all.
    files = {"a": "\nsite,k\nA1,7\n", "b": "banner\r\nk,site\r\n1,A2\r\n,A3\r\n", "c": "x\n\ufeffsite,extra\nA4,9\n", "d": "x\nsite,k\n", "e": ""}
    for name, text in files.items():
        with open(os.path.join(root, f"{name}.csv"), "w", newline="") as f:
            f.write(text)
    got = sorted(tuple(r) for r in read_export_csv(root, spark).select("site", "k", "extra").collect())
    assert got == [("A1", "7", None), ("A2", "1", None), ("A3", None, None), ("A4", None, "9")]


def test_vendor_files_are_told_apart_by_their_header(spark):
    from kpisentry.sources.vendor import load_vendor_counter_files

    root = tempfile.mkdtemp(prefix="vendor-")
    # Made-up counter files of two vendors, and one of an unknown one.
    files = {
        "a": 'x\nTime,Huawei_LTE_eNodeB,dl_volume_kbyte\n2023-05-01 11:00:00,ENB_A0123L,"1,234"\n2023-05-01 11:00:00,ENB_A0123L,"1,234"\n',
        "b": "x\nsessions_avg,NSN_BTS,Time\nERR,BSC-0307-A0124,2023-05-01 20:00:00\n",
        "c": "x\nsessions_avg,NODE,Time\n2,A0125,2023-05-01 20:00:00\n",
    }
    for name, text in files.items():
        with open(os.path.join(root, f"{name}.csv"), "w") as f:
            f.write(text)
    got = load_vendor_counter_files(spark, root, os.path.join(root, "table")).collect()
    first = ("VB", "4G", "2023-05-01 11:00:00", "ENB_A0123L", "A0123", "A0123L", 1234.0, None, None)
    second = ("VC", "2G", "2023-05-01 20:00:00", "BSC-0307-A0124", "A0124", None, None, None, None)
    third = (None, None, "2023-05-01 20:00:00", None, None, None, None, None, 2.0)
    assert sorted(map(tuple, got), key=str) == sorted([first, first, second, third], key=str)


def test_writing_files_computes_the_rows_once(spark):
    from pyspark.sql import functions as F

    from kpisentry.sources.csv_exports import write_export_csv

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up lines of three files, each line delivered twice.
    lines = spark.range(60).select(F.concat(F.lit("f"), F.col("id") % 3).alias("source_file"), (F.col("id") % 30).alias("line_no"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-once-"), "files")
    write_export_csv(lines.withColumn("thr_2g", F.lit("1,5")).mapInArrow(counted, "source_file string, line_no long, thr_2g string"), out, {"line_no": "No", "thr_2g": "Thr"})
    assert read.value == 60
    written = spark.read.text(out, wholetext=True).where("source_file = 'f1'").first()["value"]
    assert written == "KPI export f1\nNo,Thr\n" + "".join(f'{n},"1,5"\n' for n in range(1, 30, 3))


def test_many_small_files_are_written_by_several_tasks(spark):
    from kpisentry.sources.csv_exports import write_export_csv

    # Made-up lines of forty files, few bytes in all.
    lines = spark.range(80).selectExpr("concat('f', id % 40) AS source_file", "id AS line_no", "'7' AS thr_2g")
    out = tempfile.mkdtemp(prefix="csv-tasks-")
    write_export_csv(lines, out, {"line_no": "No", "thr_2g": "Thr"})
    parts = [name for _, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert len(parts) == 40 and len({name.split("-")[1] for name in parts}) > 4


def test_listing_a_folder_leaves_the_session_as_it_was(spark):
    from kpisentry.sources.csv_exports import _LISTING_TASKS

    root = tempfile.mkdtemp(prefix="csv-parts-")
    # Made-up export files, enough of them for Spark to list their folders in tasks.
    for i in range(40):
        os.makedirs(f"{root}/source_file=f{i}")
        with open(f"{root}/source_file=f{i}/a.csv", "w") as f:
            f.write(f"Banner\nsite\nA{i:04d}\n")
    before, seen = spark.conf.get(_LISTING_TASKS), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        assert read_export_csv(root, spark).count() == 40
        stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup("listing") for s in seen.getJobInfo(j).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(_LISTING_TASKS) == before
