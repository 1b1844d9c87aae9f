"""Column expressions used throughout the audit.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from kpisentry.functions.values import (
    dead,
    hour_key_is_valid,
    hour_label_to_key,
    hour_start,
    is_missing,
    kbps_to_mbytes,
    parse_number,
    present,
)
from kpisentry.functions.keys import extract_node_id, extract_site_id, file_hour_label

__all__ = [
    "dead",
    "extract_node_id",
    "extract_site_id",
    "file_hour_label",
    "hour_key_is_valid",
    "hour_label_to_key",
    "hour_start",
    "is_missing",
    "kbps_to_mbytes",
    "parse_number",
    "present",
]
