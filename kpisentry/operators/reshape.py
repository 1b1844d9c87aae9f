"""Technology as a column: one row per export row and technology.

The KPI catalogue names, for each technology, the export columns holding its
throughput, payload and availability. Binding them turns the wide export row
into three narrow rows, so every rule runs once over one table instead of
once per technology.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpisentry.config import DEFAULT_CATALOGUE

Catalogue = tuple[tuple[int, str, str, str], ...]

# The catalogue is configuration (one row per technology and role); it is
# read to the driver to build the projection, so its size is checked.
_MAX_CATALOGUE_ROWS = 300


def catalogue_from_table(kpi_catalogue: DataFrame) -> Catalogue:
    """Turn the (tech, role, column_name) catalogue table into bindings
    (tech, throughput column, payload column, availability column)."""
    rows = (
        kpi_catalogue.select("tech", "role", "column_name")
        .distinct()
        .limit(_MAX_CATALOGUE_ROWS + 1)
        .collect()
    )
    if len(rows) > _MAX_CATALOGUE_ROWS:
        raise ValueError("KPI catalogue is too large to be a column mapping")
    by_tech: dict[int, dict[str, str]] = {}
    for r in rows:
        by_tech.setdefault(int(r["tech"]), {})[r["role"]] = r["column_name"]
    out = []
    for tech in sorted(by_tech):
        roles = by_tech[tech]
        missing = {"thrput", "payload", "avail"} - roles.keys()
        if missing:
            raise ValueError(f"catalogue lacks roles {sorted(missing)} for tech {tech}")
        out.append((tech, roles["thrput"], roles["payload"], roles["avail"]))
    return tuple(out)


def kpis_by_technology(
    exports: DataFrame,
    catalogue: Catalogue = DEFAULT_CATALOGUE,
    keep: tuple[str, ...] = ("source_file", "line_no", "hour_key", "site"),
    parsed: bool = False,
) -> DataFrame:
    """Three rows per export row: ``keep`` columns, tech, and the raw thr,
    payload and avail text of that technology.

    With ``parsed``, the rows also carry n_thr, n_payload and n_avail, the
    parsed numbers. Parsing inside the generator evaluates each number once
    per row and technology, however many predicates use it later.
    """
    from kpisentry.functions import parse_number

    def fields(thr: str, payload: str, avail: str) -> list:
        out = [F.col(thr).alias("thr"), F.col(payload).alias("payload"), F.col(avail).alias("avail")]
        if parsed:
            out += [
                parse_number(thr).alias("n_thr"),
                parse_number(payload).alias("n_payload"),
                parse_number(avail).alias("n_avail"),
            ]
        return out

    structs = [
        F.struct(F.lit(tech).cast("int").alias("tech"), *fields(thr, payload, avail))
        for tech, thr, payload, avail in catalogue
    ]
    return exports.select(*keep, F.inline(F.array(*structs)))
