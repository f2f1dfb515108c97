"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwatch.llm.tables import stored


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the least of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(stored(least, "components"), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (``a``, ``b``).

    Alternates between linking larger and smaller neighbours to the least one until all
    nodes of a component are linked to its least node.  Only sums go to the driver.
    """
    current, last = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b")).distinct()
        last = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        larger = stored(larger, "components")
        smaller = _toward_least(larger)
        current = stored(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", "low"))
            .where("a != b").distinct(), "components")
