"""Laws: number parsing ignores padding and thousands commas; check overlaps;
results do not depend on the number of shuffle partitions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpisentry import jobs
from kpisentry.functions import parse_number
from kpisentry.operators.checks import flag_findings
from tests.conftest import rows_of_spark

_numbers = st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False)


def _with_commas(text: str) -> str:
    sign = "-" if text.startswith("-") else ""
    body = text.lstrip("-")
    whole, _, frac = body.partition(".")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    groups.insert(0, whole)
    return sign + ",".join(groups) + ("." + frac if frac else "")


@settings(max_examples=15, deadline=None)
@given(st.lists(_numbers, min_size=1, max_size=40))
def test_parse_ignores_padding_and_commas(spark, values):
    texts = [str(v) for v in values]
    rows = [(t, f"  {t} ", _with_commas(t)) for t in texts]
    df = spark.createDataFrame(rows, "plain string, padded string, commas string")
    got = df.select(
        parse_number("plain").alias("a"), parse_number("padded").alias("b"), parse_number("commas").alias("c")
    ).collect()
    for (t, _, _), r in zip(rows, got):
        assert r["a"] == float(t)
        assert r["a"] == r["b"] == r["c"]


# Generated KPI cells, made up for the test: missing tokens, junk, numbers.
_cells = st.one_of(
    st.none(),
    st.sampled_from(["", "N/A", "NULL", "nan", "ERR", "1d", "-,5", " 0 ", "0", "-1", "40.96", "40.97"]),
    _numbers.map(str),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_cells, _cells, _cells), min_size=1, max_size=60))
def test_check_overlaps(spark, triples):
    rows = [
        (f"f{i}.csv", i, "2023-05-01 00:00:00", "A0001", thr, pl, av, None, None, None, None, None, None)
        for i, (thr, pl, av) in enumerate(triples)
    ]
    schema = (
        "source_file string, line_no bigint, hour_key string, site string, thr_2g string, payload_2g string, "
        "avail_2g string, thr_3g string, payload_3g string, avail_3g string, thr_4g string, payload_4g string, "
        "avail_4g string"
    )
    found = flag_findings(spark.createDataFrame(rows, schema)).where(F.col("tech") == 2)
    fired: dict[int, set] = {}
    for r in found.collect():
        fired.setdefault(r["line_no"], set()).add(r["check_name"])
    for checks in fired.values():
        assert not {"throughput", "payload"} <= checks
        assert "all_down" not in checks or checks == {"all_down"}


def test_results_do_not_depend_on_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(jobs.exclude_unsynced(spark, odd))
        fa = rows_of_spark(jobs.exclusion_funnel(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of_spark(jobs.exclude_unsynced(spark, odd))
        fb = rows_of_spark(jobs.exclusion_funnel(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and fa == fb
