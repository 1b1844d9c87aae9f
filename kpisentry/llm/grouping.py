"""Deal documents into groups of bounded size that a task can hold in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 8 << 20


def group_count(docs: DataFrame, text_column: str, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of about ``group_bytes`` of text the documents make."""
    return (docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0) // group_bytes + 1


def others(docs: DataFrame, taken: list[str]) -> Column:
    """All columns but ``taken`` as one struct, so that their names cannot clash with an operator's own."""
    names = [c for c in docs.columns if c not in taken]
    return F.struct(*[docs[f"`{c}`"] for c in names]) if names else F.lit(None).cast("struct<none:int>")


def in_groups(
    docs: DataFrame, id_column: str, text_column: str, parts: int, carry: bool = False
) -> DataFrame:
    """Columns ``part``, ``id``, ``text`` (null: empty) and, with ``carry``, ``others``.

    ``part`` is the group. It comes from id and text, so it is the same whenever
    it is computed, and rows that repeat an id or have none are spread like any
    others. Ids are cast to long.
    """
    identity, text = F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.pmod(F.xxhash64(identity, text), F.lit(parts)).cast("long").alias("part"),
        identity.alias("id"),
        text.alias("text"),
        *([others(docs, [id_column, text_column]).alias("others")] if carry else []),
    )
