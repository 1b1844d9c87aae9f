"""Edge cases of the value functions and the four checks, on rows built here."""

import pytest
from pyspark.sql import functions as F

from kpisentry.functions import (
    extract_node_id,
    extract_site_id,
    hour_label_to_key,
    is_missing,
    kbps_to_mbytes,
    parse_number,
)
from kpisentry.operators.checks import flag_findings

# Made-up KPI cells: (thr, payload, avail, checks expected to fire for 2G).
RULE_CASES = [
    ("5000", "100", "100", set()),
    (None, "100", "100", {"throughput"}),
    ("0", "100", "100", {"throughput"}),
    ("-3", "100", "100", {"throughput"}),
    ("10", "100", "100", set()),
    ("5000", None, "100", {"payload"}),
    ("40.96", "0", "100", set()),
    ("40.97", "0", "100", {"payload"}),
    ("5000", "100", None, {"availability"}),
    ("0", "100", "0", {"throughput", "availability"}),
    ("5000", "0", "0", {"payload", "availability"}),
    (None, None, None, {"all_down"}),
    ("40.96", "0", "0", {"all_down"}),
    ("0", "0", "100", set()),
    ("junk", "100", "100", set()),
    ("junk", "0", "0", set()),
    ("junk", "100", "0", {"availability"}),
    ("5000", "100", "junk", set()),
    ("NaN", "100", "100", {"throughput"}),
    ("1,234.5", "0", "100", {"payload"}),
    ("5000", "junk", "100", set()),
    ("1d", "0", "0", set()),
    ("-,123", "100", "100", set()),
    (" 0 ", "100", "100", {"throughput"}),
    (" N/A ", "100", "100", set()),
    ("inf", "0", "100", {"payload"}),
]


def test_rule_table(spark):
    rows = [
        (f"f{i}.csv", i, "2023-05-01 00:00:00", "A0001", thr, payload, avail, "1", "1", "1", "1", "1", "1")
        for i, (thr, payload, avail, _) in enumerate(RULE_CASES)
    ]
    schema = (
        "source_file string, line_no bigint, hour_key string, site string, "
        "thr_2g string, payload_2g string, avail_2g string, thr_3g string, payload_3g string, "
        "avail_3g string, thr_4g string, payload_4g string, avail_4g string"
    )
    exports = spark.createDataFrame(rows, schema)
    found = flag_findings(exports).where(F.col("tech") == 2).collect()
    got: dict[int, set] = {}
    for r in found:
        got.setdefault(r["line_no"], set()).add(r["check_name"])
    for i, (thr, payload, avail, want) in enumerate(RULE_CASES):
        assert got.get(i, set()) == want, (thr, payload, avail)


def test_checks_overlap_only_as_documented(spark, sf001):
    """Throughput and payload exclude each other; all-down excludes the rest."""
    exports = spark.read.parquet(f"{sf001}/kpi_hourly.parquet")
    found = flag_findings(exports)
    per_row = found.groupBy("source_file", "line_no", "tech", "hour_key", "site").agg(
        F.collect_set("check_name").alias("c")
    )
    bad = per_row.where(
        (F.array_contains("c", "throughput") & F.array_contains("c", "payload"))
        | (F.array_contains("c", "all_down") & (F.size("c") > 1))
    )
    # Repeated (copied) rows collapse into one group, so a set of checks
    # per key is enough for the law.
    assert bad.count() == 0


NUMBER_CASES = [
    ("1,234.56", 1234.56),
    (" 12 ", 12.0),
    ("-1", -1.0),
    ("0.00", 0.0),
    ("1e3", 1000.0),
    (".5", 0.5),
    ("-,123", None),
    ("1d", None),
    ("0x1p3", None),
    ("1_000", None),
    ("#DIV/0!", None),
    ("NaN", None),
    ("", None),
    (None, None),
    ("ERR", None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(v,) for v, _ in NUMBER_CASES], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [w for _, w in NUMBER_CASES]


def test_parse_number_infinity_is_a_number(spark):
    df = spark.createDataFrame([("inf",), ("Infinity",), ("-INF",)], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [float("inf"), float("inf"), float("-inf")]


MISSING_CASES = [
    (None, True),
    ("", True),
    ("N/A", True),
    ("NULL", True),
    ("nan", True),
    ("-nan", True),
    ("<NA>", True),
    (" N/A ", False),
    ("ERR", False),
    ("1d", False),
    ("0", False),
    ("-1", False),
    ("n.a.", False),
]


def test_is_missing(spark):
    df = spark.createDataFrame([(v,) for v, _ in MISSING_CASES], "v string")
    got = [r[0] for r in df.select(is_missing("v")).collect()]
    assert got == [w for _, w in MISSING_CASES]


def test_kbps_to_mbytes_rounds_half_to_even(spark):
    df = spark.createDataFrame([(40.96,), (40.97,), (0.0,), (-3.0,), (None,)], "v double")
    got = [r[0] for r in df.select(kbps_to_mbytes("v")).collect()]
    assert got[0] == 0.0 and got[1] == 0.01 and got[2] == 0.0
    assert got[3] <= 0 and got[4] is None


@pytest.mark.parametrize(
    "name,site_id,node_id",
    [
        ("T0001", "T0001", None),
        ("BSC1_T0001A", "T0001", "T0001A"),
        ("AB12345_T0001", "B1234", None),
        ("t0001", None, None),
        ("lab-14", None, None),
        ("ENB_A0123L", "A0123", "A0123L"),
        ("A0123_BTS", "A0123", None),
        ("Ä0123", None, None),
    ],
)
def test_site_and_node_ids(spark, name, site_id, node_id):
    df = spark.createDataFrame([(name,)], "n string")
    r = df.select(extract_site_id("n"), extract_node_id("n")).first()
    assert (r[0], r[1]) == (site_id, node_id)


def test_hour_label_to_key(spark):
    df = spark.createDataFrame([("h2023050107",)], "l string")
    assert df.select(hour_label_to_key("l")).first()[0] == "2023-05-01 07:00:00"
