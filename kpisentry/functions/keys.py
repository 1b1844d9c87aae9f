"""Key expressions: site IDs, node IDs and file hours found inside names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpisentry.config import NODE_ID_PATTERN, SITE_ID_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_site_id(c: Column | str) -> Column:
    """Leftmost capital letter followed by four digits in a name, or null.

    'BSC-0307_A0123B' gives 'A0123'; 'a0123' and 'lab-17' give null.
    """
    return F.regexp_substr(_col(c), F.lit(SITE_ID_PATTERN))


def extract_node_id(c: Column | str) -> Column:
    """Leftmost capital letter, four digits and one more capital letter, or null."""
    return F.regexp_substr(_col(c), F.lit(NODE_ID_PATTERN))


def file_hour_label(source_file: Column | str) -> Column:
    """The YYYYMMDDHH hour carried in an export file name such as
    ``kpi_R07N_2023050107_r1.csv``, or null when the name has none."""
    return F.nullif(
        F.regexp_extract(_col(source_file), r"_([0-9]{10})_", 1), F.lit("")
    )
