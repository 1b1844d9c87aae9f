"""Audit settings: the values the KPI audit depends on, gathered in one place.

Every operator takes its constants from an :class:`AuditConfig`, so a team can
change a threshold or a band mapping without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Tokens that mark an export cell as missing (compared exactly, with case,
# without trimming). These are the default missing-value markers of common
# CSV exporters, plus the empty string.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A KPI cell counts as a number only when its text matches this pattern
# (ignoring case). It admits white space at both ends, thousands commas and
# exponents and rejects forms a bare cast would accept, such as '1d', '0x1p3'
# or '1_000'. No part gives back what it took (the second '+'), so text that
# is no number is turned down at once.
NUMBER_PATTERN = (
    r"^[ \t\n\x0b\f\r]*+[+-]?+"
    r"(?:(?:[0-9][0-9,]*+(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf|infinity))"
    r"[ \t\n\x0b\f\r]*+$"
)

# Site IDs are one capital letter and four digits, found anywhere in a name;
# node IDs add one more capital letter.
SITE_ID_PATTERN = r"[A-Z][0-9]{4}"
NODE_ID_PATTERN = r"[A-Z][0-9]{4}[A-Z]"

# Site names may begin with the controller the site hangs on.
CONTROLLER_PATTERN = r"BSC-[0-9]{4}"

# Hour keys of the exports look like 2023-05-01 07:00:00.
HOUR_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00\z"

# The nine KPI columns of an export row, per technology:
# (tech, throughput column, payload column, availability column).
DEFAULT_CATALOGUE: tuple[tuple[int, str, str, str], ...] = (
    (2, "thr_2g", "payload_2g", "avail_2g"),
    (3, "thr_3g", "payload_3g", "avail_3g"),
    (4, "thr_4g", "payload_4g", "avail_4g"),
)

KPI_COLUMNS: tuple[str, ...] = tuple(c for _, *cols in DEFAULT_CATALOGUE for c in cols)

# Column headers of the exporter's CSV files and the names used here. The
# headers are irregular as delivered (a space in the 3G availability header,
# '(%)' on 3G throughput) and must match exactly.
EXPORT_HEADER_NAMES: dict[str, str] = {
    "Time": "hour_key",
    "SITE": "site",
    "2G_EGPRS_LLC_THROUGHPUT_IR(Kbps)": "thr_2g",
    "2G_PAYLOAD_LLC_TOTAL_KBYTE_IR(KB)": "payload_2g",
    "2G_TCH_AVAILABILITY_IR(%)": "avail_2g",
    "3G_Throughput_HS_DC_NodeB_kbps_IR(%)": "thr_3g",
    "3G_PAYLOAD_TOTAL_3G_KBYTE_IR(KB)": "payload_3g",
    "3G Cell_Avail_Sys_IR(%)": "avail_3g",
    "4G_Throughput_UE_DL_kbps_IR(Kbps)": "thr_4g",
    "4G_PAYLOAD_TOTAL_KBYTE_IR(KB)": "payload_4g",
    "4G_CELL_AVAIL_SYS_IR": "avail_4g",
}

# Headers of the lookup workbooks and the names used here.
REGISTER_HEADER_NAMES: dict[str, str] = {
    "Site ID": "site_id",
    "2G SOAC Date": "soac_2g",
    "U2100 SOAC Date": "soac_u2100",
    "U900 SOAC Date": "soac_u900",
    "L1800 SOAC Date": "soac_l1800",
    "L2600 SOAC Date": "soac_l2600",
    "L900 SOAC Date": "soac_l900",
}
DEACTIVATED_HEADER_NAMES: dict[str, str] = {"MOENTITYNAME": "entity_name"}
UNSYNC_SITE_HEADER = "site_id"

# Vendor counter files name their node column after vendor and technology; nothing else in a file tells them.
VENDOR_NODE_HEADERS: dict[str, tuple[str, str]] = {
    "Ericsson_BTS": ("VA", "2G"),
    "Huawei_BTS": ("VB", "2G"),
    "NSN_BTS": ("VC", "2G"),
    "Ericsson_ENodeB": ("VA", "4G"),
    "Huawei_LTE_eNodeB": ("VB", "4G"),
    "NSN_FDD_LNBTS": ("VC", "4G"),
}

# Register columns holding the commissioning date of each band.
SOAC_COLUMNS: tuple[str, ...] = (
    "soac_2g",
    "soac_u2100",
    "soac_u900",
    "soac_l1800",
    "soac_l2600",
    "soac_l900",
)

# Which band dates commission a technology.
DEFAULT_BANDS: dict[int, tuple[str, ...]] = {
    2: ("soac_2g",),
    3: ("soac_u2100", "soac_u900"),
    4: ("soac_l1800", "soac_l2600", "soac_l900"),
}

# The four row checks, in report order.
CHECK_NAMES: tuple[str, ...] = ("throughput", "payload", "availability", "all_down")

# Sub-string that marks a malformed 4G throughput cell.
MALFORMED_MARK = "-,"


@dataclass(frozen=True)
class AuditConfig:
    """Settings of one audit run.

    coverage_threshold: an hour with at most this many distinct raw site names
        is reported as thin.
    deactivation_techs: technologies to which the deactivated list applies.
    malformed_column: the raw column whose malformed cells drop a whole row.
    """

    coverage_threshold: int = 10_900
    deactivation_techs: tuple[int, ...] = (2,)
    malformed_column: str = "thr_4g"
    bands: dict[int, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_BANDS))


DEFAULT_CONFIG = AuditConfig()
