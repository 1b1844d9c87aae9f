"""Exact nearest neighbours by inner product, in blocks of matrix products.

Vectors are stacked into tiles. Every tile of queries meets every tile of
candidates in one matrix product, which keeps the best of each query at once;
the short lists are then merged a few dozen at a time until one is left per
query. A task never holds more than two tiles or one small group of lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_ROWS = 2048
FAN_IN = 32
_EXACT = 1 << 53


def integer_vectors(column: Column, scale: int) -> Column:
    """floor(scale * x) of each component as double; null where the vector or a component is null or not finite."""
    values = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(F.coalesce(finite, F.lit(False)), values)


def _tiles(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Stack (id, vector) rows into matrices of about ``rows`` rows, one per row of the result; also their number."""

    def stack(group: pa.Table) -> pa.Table:
        values = group["vector"].combine_chunks()
        return pa.table(
            {
                "tile": group["tile"].slice(0, 1),
                "ids": pa.array([group["id"].to_numpy().tobytes()]),
                "values": pa.array([values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]),
            }
        )

    tiles = max(1, math.ceil(vectors.count() / rows))
    dealt = vectors.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("long"))
    return dealt.groupBy("tile").applyInArrow(stack, "tile long, ids binary, values binary"), tiles


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: as doubles where no sum can pass 2^53, else as 64-bit integers."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if most < _EXACT:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def top_k(queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, ties to the smaller id.

    Both tables have an ``id`` (long) and a ``vector`` (array<long>, all of one
    length). A query is no candidate of its own. Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``; all candidates if there are fewer
    than ``k``. Rows with a null id or vector take no part; a candidate id that
    several rows carry may be listed once per row.
    """
    queries, _ = _tiles(queries.select("id", "vector").dropna(), max(1, tile_rows // 4))
    candidates, level = _tiles(candidates.select("id", "vector").dropna(), tile_rows)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                order = np.argsort(ids, kind="stable")  # equal scores then fall in order of id
                ids = ids[order]
                scores = products(
                    np.frombuffer(row["query_values"], np.int64).reshape(len(own), -1),
                    np.frombuffer(row["values"], np.int64).reshape(len(ids), -1)[order],
                )
                query, place = _best(scores, own[:, None] != ids[None, :], k)
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": pa.array(own[query]),
                        "tile": pa.array(np.full(len(query), row["tile"])),
                        "id": pa.array(ids[place]),
                        "score": pa.array(scores[query, place]),
                    }
                )

    names = {"tile": "query_tile", "ids": "query_ids", "values": "query_values"}
    tiles = candidates.join(queries.withColumnsRenamed(names).drop("query_tile"), F.lit(True))
    lists = tiles.mapInArrow(select, "query_id long, tile long, id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, k)
    while True:
        level = -(-level // FAN_IN)
        merged = lists.groupBy("query_id", F.expr(f"tile % {level}").alias("tile")).agg(best.alias("best"))
        ranked = merged.select("query_id", "tile", F.posexplode("best").alias("at", "hit"))
        lists = ranked.select(
            "query_id", "tile", (F.col("at") + 1).alias("rank"), "hit.id", (-F.col("hit.less")).alias("score")
        )
        if level == 1:
            return lists.drop("tile")


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores; of equal ones the first columns."""
    low = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, low)
    n = masked.shape[1]
    if n > k:
        edge = np.partition(masked, n - k, axis=1)[:, n - k, None]
        above = masked > edge
        level = masked == edge
        above |= level & (np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True))
        return np.nonzero(above & allowed)
    return np.nonzero(allowed)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, among all others, by integer inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"), integer_vectors(F.col("embedding"), 256).alias("vector")
    )
    found = top_k(vectors.filter(F.col("id") % 50 == 0), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
