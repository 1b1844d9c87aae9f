"""Deal documents into shards of even size that keep equal texts together.

Documents with the same text are linked. They start where their ids put them;
then *balanced label propagation* moves them: in each round every group of
linked documents looks for the shard that holds most of it, and moves there as
far as the shard's quota allows. A group too large for a shard is first cut into
parts. Documents without links cut no edge wherever they go, so they level the
shards afterwards, the largest first.

All steps are joins, aggregates and running sums over chunks of bounded size;
only one number per shard comes to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpisentry.llm.scratch import Scratch

SHARDS = 40
ROW_BYTES = 16
ROUNDS = 4
_CHUNK_ROWS = 50_000


def _before(rows: DataFrame, key: str, order: list[str], value: Column, chunks: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same ``key`` that come earlier in some fixed order.

    Rows are numbered in chunks first, then each chunk gets what lies before it.
    """
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks))).withColumn("value", value.cast("long"))
    up_to = Window.partitionBy(key, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy(key, "chunk").agg(F.sum("value").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy(key).orderBy("chunk")) - F.col("total")
    totals = totals.select(key, "chunk", earlier.alias("earlier"))
    summed = rows.withColumn("within", F.sum("value").over(up_to) - F.col("value")).join(totals, [key, "chunk"])
    return summed.withColumn("before", F.col("earlier") + F.col("within")).drop("chunk", "value", "within", "earlier")


def _propagated(linked: DataFrame, quota: float, shards: int, scratch: Scratch) -> DataFrame:
    """``unit`` and ``shard`` for each group of linked documents that found room in a shard."""
    held = linked.groupBy("unit", "shard").agg(F.sum("size").alias("bytes"))
    state = scratch.saved(held)
    for turn in range(ROUNDS):
        load = state.groupBy("shard").agg(F.sum("bytes").alias("load"))
        # A group asks for the shard that holds most of it; if it was turned down before, for another one.
        asked = state.groupBy("unit").agg(
            F.max_by("shard", F.struct("bytes", "shard")).alias("most"),
            F.sum("bytes").alias("all"),
            F.max("bytes").alias("there"),
        )
        asked = asked.withColumn(
            "shard",
            F.when(F.lit(turn < 2) | (F.col("there") == F.col("all")), F.col("most")).otherwise(
                F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(shards)).cast("int")
            ),
        ).withColumn("added", F.col("all") - F.when(F.col("shard") == F.col("most"), F.col("there")).otherwise(0))
        demand = asked.groupBy("shard").agg(F.sum("added").alias("demand"))
        room = demand.join(load, "shard", "left").select(
            "shard", ((quota - F.coalesce("load", F.lit(0))) / F.greatest("demand", F.lit(1))).alias("share")
        )
        # The quota is kept by letting in a matching share of those who ask, drawn by hash.
        draw = F.pmod(F.xxhash64("unit", F.lit(-1 - turn)), F.lit(1 << 20)) / (1 << 20)
        moved = (
            asked.join(room, "shard")
            .filter((F.col("added") == 0) | (draw < F.col("share")))
            .select("unit", F.col("shard").alias("target"))
        )
        following = scratch.saved(
            state.join(moved, "unit", "left")
            .groupBy("unit", F.coalesce("target", "shard").alias("shard"))
            .agg(F.sum("bytes").alias("bytes"))
        )
        scratch.drop(state)
        state = following
    return state.groupBy("unit").agg(F.max_by("shard", F.struct("bytes", "shard")).alias("target"))


def _level(loads: list[float], amount: float) -> list[float]:
    """What to add to each load so that ``amount`` in total lifts the lowest ones to one level."""
    low, high = min(loads), max(loads) + amount
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(max(0.0, middle - x) for x in loads) < amount else (low, middle)
    return [max(0.0, high - x) for x in loads]


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place there, from 0).

    ``size`` is the text's UTF-8 bytes plus 16 for the row. The sums of sizes
    are as even as the smallest documents allow. Null texts count as empty;
    rows without an id and repeated rows are dealt like any other.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = scratch.saved(
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("words"),
        )
    )
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    quota, chunks = (total["size"] or 0) / shards, total["n"] // _CHUNK_ROWS + 1

    same = ["words", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(4 * F.col("n") * F.col("size") / F.lit(max(1.0, quota)))
    linked = rows.join(groups, same).select(
        "id",
        "size",
        "text_crc32",
        F.xxhash64(*same, F.pmod(F.xxhash64("id"), parts)).alias("unit"),
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
    )
    linked = scratch.saved(linked)
    placed = linked.drop("shard").join(_propagated(linked, quota, shards, scratch), "unit")
    placed = _before(placed, "target", ["unit", "id"], F.col("size"), chunks)
    placed = scratch.saved(placed.withColumn("fits", F.col("before") + F.col("size") <= quota))

    # Free to go anywhere: texts that occur once, and what a full shard could not take.
    free = rows.join(groups, same, "left_anti").select("id", "size", "text_crc32")
    free = free.unionByName(placed.filter(~F.col("fits")).select("id", "size", "text_crc32"))
    free = free.withColumn("class", F.floor(2 * F.log2("size")).cast("int"))
    free = scratch.saved(_before(free, "class", ["text_crc32", "id"], F.col("size"), chunks))

    loads = [0.0] * shards
    for r in placed.filter("fits").groupBy("target").agg(F.sum("size").alias("size")).collect():
        loads[r.target] += r["size"]
    shard = F.lit(None).cast("int")
    for r in sorted(free.groupBy("class").agg(F.sum("size").alias("size")).collect(), reverse=True):
        ends, end = [], 0.0
        for added in _level(loads, r["size"]):
            end += added
            ends.append(end)
        middle = F.col("before") + F.col("size") / 2
        passed = F.filter(F.array(*map(F.lit, ends[:-1])), lambda e: e <= middle) if shards > 1 else F.array()
        own = F.size(passed)
        shard = F.when(F.col("class") == r["class"], own).otherwise(shard)
        for s in free.filter(F.col("class") == r["class"]).groupBy(own.alias("shard")).agg(F.sum("size").alias("size")).collect():
            loads[s.shard] += s["size"]

    dealt = placed.filter("fits").select("id", "size", "text_crc32", F.col("target").alias("shard"))
    dealt = dealt.unionByName(free.select("id", "size", "text_crc32", shard.alias("shard")))
    slots = _before(dealt, "shard", ["id", "text_crc32"], F.lit(1), chunks)
    return slots.select("id", "size", "text_crc32", "shard", F.col("before").alias("slot"))


def document_shards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in 40 shards of near-equal bytes that keep copies together."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
