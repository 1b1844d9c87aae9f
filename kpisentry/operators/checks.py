"""The four row checks and the findings they produce.

Each check compares the three KPIs of one technology in one export row:

* throughput: traffic but no throughput
  (``dead(thr) and num(payload) > 0``; unrounded kbit/s)
* payload: throughput but no traffic
  (``dead(payload) and mb(thr) > 0``)
* availability: active but unavailable
  (``dead(avail) and (mb(thr) > 0 or num(payload) > 0)``)
* all_down: nothing alive
  (``dead(avail) and (missing(thr) or mb(thr) <= 0) and dead(payload)``)

``dead(x)`` is ``missing(x) or num(x) <= 0``; a comparison with a null number
is false, so junk text (neither missing nor a number) never counts as dead.
``mb`` is throughput in megabytes rounded half to even to two places, so the
payload, availability and all-down checks treat 40.96 kbit/s as zero.

All four are evaluated in one projection over the long (row x technology)
table; healthy rows are dropped right there, before any join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpisentry.config import CHECK_NAMES, DEFAULT_CATALOGUE
from kpisentry.functions import dead, is_missing, kbps_to_mbytes, parse_number
from kpisentry.operators.reshape import Catalogue, kpis_by_technology

FINDING_COLUMNS = (
    "check_name",
    "tech",
    "source_file",
    "line_no",
    "hour_key",
    "site",
    "thr",
    "payload",
    "avail",
)

CHECK_COLUMNS = ("tech", "source_file", "line_no", "hour_key", "site", "thr", "payload", "avail")


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def check_conditions(
    thr: str = "thr",
    payload: str = "payload",
    avail: str = "avail",
    parsed: tuple[str, str, str] | None = None,
) -> dict[str, Column]:
    """The four check predicates over raw thr, payload and avail columns.

    ``parsed`` names columns already holding the three parsed numbers;
    otherwise they are parsed here. Each predicate is true or false, never
    null.
    """
    if parsed is None:
        n_thr, n_payload, n_avail = parse_number(thr), parse_number(payload), parse_number(avail)
    else:
        n_thr, n_payload, n_avail = (F.col(c) for c in parsed)
    mb = kbps_to_mbytes(n_thr)
    thr_dead = dead(thr, n_thr)
    payload_dead = dead(payload, n_payload)
    avail_dead = dead(avail, n_avail)
    payload_pos = _false_if_null(n_payload > 0)
    mb_pos = _false_if_null(mb > 0)
    return {
        "throughput": thr_dead & payload_pos,
        "payload": payload_dead & mb_pos,
        "availability": avail_dead & (mb_pos | payload_pos),
        "all_down": avail_dead
        & (is_missing(thr) | _false_if_null(mb <= 0))
        & payload_dead,
    }


def flag_long(long: DataFrame) -> DataFrame:
    """Findings of the four checks over a long (row x technology) table.

    One output row per input row and check that fires, carrying
    ``check_name``; other columns pass through. Repeated rows stay repeated.
    """
    parsed = ("n_thr", "n_payload", "n_avail")
    has_parsed = all(c in long.columns for c in parsed)
    conds = check_conditions(parsed=parsed if has_parsed else None)
    flags = [F.col(f"_c_{name}") for name in CHECK_NAMES]
    fired = F.filter(
        F.array(*[F.when(F.col(f"_c_{n}"), F.lit(n)) for n in CHECK_NAMES]),
        lambda x: x.isNotNull(),
    )
    passthrough = [c for c in long.columns if not (has_parsed and c in parsed)]
    return (
        long.select(*passthrough, *[conds[n].alias(f"_c_{n}") for n in CHECK_NAMES])
        .where(flags[0] | flags[1] | flags[2] | flags[3])
        .select(F.explode(fired).alias("check_name"), *passthrough)
    )


def flag_findings(
    exports: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE, extra: tuple[str, ...] = ()
) -> DataFrame:
    """All findings of all checks and technologies for export rows; ``extra``
    export columns ride along."""
    keep = ("source_file", "line_no", "hour_key", "site", *extra)
    long = kpis_by_technology(exports, catalogue, keep=keep, parsed=True)
    return flag_long(long).select(*FINDING_COLUMNS, *extra)


def run_check(
    exports: DataFrame, check_name: str, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Rows, per technology, for which one check fires."""
    if check_name not in CHECK_NAMES:
        raise ValueError(f"unknown check {check_name!r}")
    long = kpis_by_technology(exports, catalogue, parsed=True)
    cond = check_conditions(parsed=("n_thr", "n_payload", "n_avail"))[check_name]
    return long.where(cond).select(*CHECK_COLUMNS)


def check_throughput(exports: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE) -> DataFrame:
    """Rows that carry traffic but report no throughput."""
    return run_check(exports, "throughput", catalogue)


def check_payload(exports: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE) -> DataFrame:
    """Rows that report throughput but no traffic."""
    return run_check(exports, "payload", catalogue)


def check_availability(exports: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE) -> DataFrame:
    """Rows that are active but report the cells unavailable."""
    return run_check(exports, "availability", catalogue)


def check_all_down(exports: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE) -> DataFrame:
    """Rows in which availability, throughput and traffic are all dead."""
    return run_check(exports, "all_down", catalogue)
