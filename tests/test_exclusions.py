"""Join semantics of the three exclusions, on findings and lookups built here."""

from kpisentry.operators.exclusions import (
    commissioned_only,
    deactivation_audit,
    exclude_deactivated,
    exclude_unsynced,
    keep_commissioned,
)
from kpisentry.sources.lookups import load_unsync_flags

# Findings, register rows, entities and flags below are made up for the tests.
FINDING = "check_name string, tech int, source_file string, line_no bigint, hour_key string, site string, thr string, payload string, avail string"
REGISTER = "site_id string, soac_2g string, soac_u2100 string, soac_u900 string, soac_l1800 string, soac_l2600 string, soac_l900 string"
HOUR = "2023-05-01 07:00:00"


def _finding(spark, site, tech=2, n=1):
    rows = [("throughput", tech, "f.csv", i, HOUR, site, "0", "100", "100") for i in range(n)]
    return spark.createDataFrame(rows, FINDING)


def _register(spark, rows):
    return spark.createDataFrame(rows, REGISTER)


def test_unregistered_site_vanishes(spark):
    reg = _register(spark, [("T0002", "2019-01-01", None, None, None, None, None)])
    assert keep_commissioned(_finding(spark, "T0001"), reg).count() == 0


def test_band_dates_per_technology(spark):
    reg = _register(spark, [("T0001", None, None, "2019-03-01", None, None, None)])
    counts = {t: keep_commissioned(_finding(spark, "T0001", tech=t), reg).count() for t in (2, 3, 4)}
    assert counts == {2: 0, 3: 1, 4: 0}


def test_commissioned_only_keeps_each_row_once(spark):
    dates = ("2019-01-01", None, None, None, None, None)
    reg = _register(spark, [("T0001", *dates), ("T0001", *dates), (None, *dates)])
    findings = _finding(spark, "T0001", n=2).unionByName(_finding(spark, "T0001", tech=3))
    findings = findings.unionByName(_finding(spark, "T0002")).unionByName(_finding(spark, "no id"))
    kept = commissioned_only(findings, reg)
    assert sorted((r["site"], r["tech"]) for r in kept.collect()) == [("T0001", 2), ("T0001", 2), ("no id", 2)]
    assert keep_commissioned(kept, reg).count() == keep_commissioned(findings, reg).count() == 5


def test_daily_totals_are_no_hour(spark):
    matrix = spark.createDataFrame([("T0001", 1.0, 24.0)], "site string, h2023050107 double, DAILY_SUMMATION double")
    assert [(r["hour_key"], r["unsync_flag"]) for r in load_unsync_flags(matrix).collect()] == [(HOUR, 1.0)]


def test_future_and_text_dates_count_missing_tokens_do_not(spark):
    reg = _register(
        spark,
        [
            ("T0001", "2099-01-01", None, None, None, None, None),
            ("T0002", "Pending", None, None, None, None, None),
            ("T0003", "N/A", None, None, None, None, None),
            ("T0004", "", None, None, None, None, None),
        ],
    )
    findings = _finding(spark, "T0001").unionByName(_finding(spark, "T0002")).unionByName(
        _finding(spark, "T0003")
    ).unionByName(_finding(spark, "T0004"))
    kept = {r["site"] for r in keep_commissioned(findings, reg).collect()}
    assert kept == {"T0001", "T0002"}


def test_repeated_register_rows_multiply(spark):
    row = ("T0001", "2019-01-01", None, None, None, None, None)
    reg = _register(spark, [row, row])
    assert keep_commissioned(_finding(spark, "T0001"), reg).count() == 2


def test_null_site_id_pairs_with_null_register_id(spark):
    reg = _register(spark, [(None, "2019-01-01", None, None, None, None, None)])
    assert keep_commissioned(_finding(spark, "lab-14"), reg).count() == 1


def test_deactivated_only_for_2g_and_never_multiplies(spark):
    reg = _register(spark, [("T0001", "2019", "2019", None, "2019", None, None)])
    ents = spark.createDataFrame(
        [(1, "BSC1/T0001A"), (2, "BSC1/T0001B"), (3, None), (4, "SPARE_1")],
        "entity_id bigint, entity_name string",
    )
    for tech, want in ((2, 0), (3, 1), (4, 1)):
        kept = keep_commissioned(_finding(spark, "T0001", tech=tech), reg)
        assert exclude_deactivated(kept, ents).count() == want
    kept2 = keep_commissioned(_finding(spark, "T0001", tech=2), reg)
    assert deactivation_audit(kept2, ents).count() == 2


def _flags(spark, flags):
    rows = [("T0001", "T0001", "h2023050107", HOUR, f) for f in flags]
    return spark.createDataFrame(rows, "site string, site_id string, label string, hour_key string, unsync_flag double")


def test_unsync_flag_matches(spark):
    reg = _register(spark, [("T0001", "2019", None, None, None, None, None)])
    kept = keep_commissioned(_finding(spark, "T0001"), reg)
    cases = {
        (1.0,): 0,
        (0.0,): 1,
        (2.0,): 1,
        (None,): 1,
        (1.0, 1.0): 0,
        (1.0, 0.0): 1,
        (0.0, 0.0): 2,
    }
    for flags, want in cases.items():
        assert exclude_unsynced(kept, _flags(spark, list(flags))).count() == want, flags
    none = spark.createDataFrame([], "site string, site_id string, label string, hour_key string, unsync_flag double")
    out = exclude_unsynced(kept, none).select("unsync_flag").collect()
    assert [r[0] for r in out] == [None]
