"""The three lookups that explain findings: site register, deactivated list,
unsync matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpisentry.config import SOAC_COLUMNS
from kpisentry.functions import extract_site_id, hour_label_to_key


# The matrix as delivered ends in a column of daily totals, which names no hour.
DAILY_TOTAL_COLUMN = "DAILY_SUMMATION"


def load_site_register(site_register: DataFrame) -> DataFrame:
    """Site ID (unchanged: not trimmed, not case-folded) and the six band
    commissioning dates as raw text. Repeated and null IDs are kept."""
    return site_register.select(
        "site_id", *[F.col(c).cast("string").alias(c) for c in SOAC_COLUMNS]
    )


def load_deactivated_list(deactivated_entities: DataFrame) -> DataFrame:
    """Every listed entity with the site ID its name holds (null when none).

    No status column is consulted: every listed row counts as deactivated.
    """
    return deactivated_entities.select(
        "entity_id", "entity_name", extract_site_id("entity_name").alias("site_id")
    )


def deactivated_site_ids(deactivated_entities: DataFrame) -> DataFrame:
    """Distinct site IDs that have at least one listed entity."""
    return (
        load_deactivated_list(deactivated_entities)
        .where(F.col("site_id").isNotNull())
        .select("site_id")
        .distinct()
    )


def hour_columns(unsync_matrix: DataFrame, label_column: str = "site") -> list[str]:
    """The hourly flag columns of the wide unsync matrix (all but the label and the daily total)."""
    return [c for c in unsync_matrix.columns if c not in (label_column, DAILY_TOTAL_COLUMN)]


def hour_labels(unsync_matrix: DataFrame, label_column: str = "site") -> DataFrame:
    """One row per hourly column label with the hour key it names."""
    spark = unsync_matrix.sparkSession
    labels = hour_columns(unsync_matrix, label_column)
    return spark.createDataFrame([(c,) for c in labels], "label string").select(
        "label", hour_label_to_key("label").alias("hour_key")
    )


def load_unsync_flags(unsync_matrix: DataFrame, label_column: str = "site") -> DataFrame:
    """Unpivot the wide site x hour matrix into (site, site_id, label,
    hour_key, unsync_flag) rows. Null flags and repeated labels are kept."""
    cols = hour_columns(unsync_matrix, label_column)
    # Unpivot needs one value type. Cast only the columns that differ: a
    # projection of hundreds of casts is slow to analyse, and exported
    # matrices are normally all double already.
    types = dict(unsync_matrix.dtypes)
    odd = {c for c in cols if types[c] != "double"}
    typed = unsync_matrix
    if odd:
        typed = unsync_matrix.withColumns({c: F.col(c).cast("double") for c in odd})
    if label_column != "site":
        typed = typed.withColumnRenamed(label_column, "site")
    # A stack generator emits (label, flag) pairs row by row; it plans and
    # runs far faster than an Expand with one projection per hour column.
    pairs = [x for c in cols for x in (F.lit(c), F.col(c))]
    long = typed.select("site", F.stack(F.lit(len(cols)), *pairs).alias("label", "unsync_flag"))
    return long.select(
        "site",
        extract_site_id("site").alias("site_id"),
        "label",
        hour_label_to_key("label").alias("hour_key"),
        "unsync_flag",
    )
