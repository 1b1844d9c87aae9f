"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpisentry.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has two columns ``a`` and ``b`` of any ordered type. Links are
    moved to the smallest neighbour in turn among larger and smaller
    neighbours, which turns every component into a star in few rounds. Nothing
    but two counts comes to the driver.
    """
    stars = scratch.saved(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (
            larger.join(least, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .filter("node != root")
            .distinct()
        )
        following = scratch.saved(smaller)
        now = following.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        scratch.drop(stars)
        stars = following
        if now == state:
            return stars
        state = now
