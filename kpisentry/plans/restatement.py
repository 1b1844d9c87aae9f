"""How each day's findings changed after the day was first reported.

Late files and corrections replace the current row of a site-hour. One grouping of
the export rows finds both rows of every site-hour, the one that was current at the
day's first report and the one that is current now; the audit then runs once over
both kinds together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpisentry.config import CHECK_NAMES, DEFAULT_CONFIG, KPI_COLUMNS, AuditConfig
from kpisentry.functions import hour_key_is_valid
from kpisentry.operators.current import SITE_HOUR_KEY, delivery_order
from kpisentry.plans.audit import TECHS, AuditTables, final_findings

FIRST_REPORT_HOUR = 6


def _midnight() -> Column:
    """The UTC instant at which the day of a well-formed hour key begins, null if there is no such day."""
    return F.when(
        hour_key_is_valid("hour_key"),
        F.try_to_timestamp(F.concat(F.substring("hour_key", 1, 10), F.lit(" 00Z")), F.lit("yyyy-MM-dd HHX")),
    )


def first_and_current_rows(exports: DataFrame, report_hour: int) -> DataFrame:
    """The row of each site-hour that was current at ``report_hour`` (UTC) of the day after (``in_first``) and
    the one that is current now (``in_last``); one row with both flags where they are the same."""
    reported = _midnight() + F.make_dt_interval(hours=F.lit(24 + report_hour))
    row = F.struct("source_file", "line_no", *KPI_COLUMNS)
    in_time = F.when(F.col("received_at") <= reported, delivery_order())
    both = (
        exports.where(F.col("site").isNotNull() & _midnight().isNotNull())
        .groupBy(*SITE_HOUR_KEY)
        .agg(F.max_by(row, delivery_order()).alias("last"), F.max_by(row, in_time).alias("first"))
    )
    same = F.col("first").eqNullSafe(F.col("last"))
    current = F.struct(F.col("last").alias("row"), same.alias("in_first"), F.lit(True).alias("in_last"))
    earlier = F.struct(F.col("first").alias("row"), F.lit(True).alias("in_first"), F.lit(False).alias("in_last"))
    replaced = F.when(~same & F.col("first").isNotNull(), earlier)
    return both.select(*SITE_HOUR_KEY, F.inline(F.array_compact(F.array(current, replaced)))).select(
        *SITE_HOUR_KEY, "row.*", "in_first", "in_last"
    )


def findings_restatement(
    t: AuditTables, report_hour: int = FIRST_REPORT_HOUR, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per day, technology and check: findings at the day's first report, those resolved and added since, and
    findings now. A finding is a site, cell and hour; twelve rows per day that any export row names."""
    rows = first_and_current_rows(t.exports, report_hour)
    found = final_findings(t, exports=rows, config=config, extra=("cell", "in_first", "in_last"))
    findings = found.groupBy(*SITE_HOUR_KEY, "tech", "check_name").agg(
        F.max("in_first").alias("first"), F.max("in_last").alias("last")
    )
    day = F.substring("hour_key", 1, 10).alias("day")
    counts = findings.groupBy(day, "tech", "check_name").agg(
        F.count_if("first").alias("n_first"),
        F.count_if(F.col("first") & ~F.col("last")).alias("n_resolved"),
        F.count_if(F.col("last") & ~F.col("first")).alias("n_added"),
        F.count_if("last").alias("n_last"),
    )
    kinds = [F.struct(F.lit(g).alias("tech"), F.lit(c).alias("check_name")) for g in TECHS for c in CHECK_NAMES]
    days = t.exports.where(_midnight().isNotNull()).select(day).distinct()
    grid = days.select("day", F.inline(F.array(*kinds)))
    return grid.join(counts, ["day", "tech", "check_name"], "left").fillna(0)
