"""Exact order statistics without gathering a column in one place."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, column: str, k: int, *, distinct: bool = False,
                 buckets: int = 4096, max_candidates: int = 100_000) -> int | None:
    """The ``k``-th smallest (1-based) non-null integer value of ``column``.

    Narrows the value range with per-bucket counts (a partial aggregate per
    pass, so only ``buckets`` counts reach the driver) until at most
    ``max_candidates`` values remain, then picks the exact one.  With
    ``distinct`` each value counts once.
    """
    values = df.select(F.col(column).cast("long").alias("x")).filter(F.col("x").isNotNull())
    if distinct:
        values = values.distinct()
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
        if row is None or row["n"] == 0 or k < 1 or k > row["n"]:
            return None
        lo, hi, below = int(row["lo"]), int(row["hi"]), 0
        while True:
            window = values.filter(F.col("x").between(lo, hi))
            size = window.count()
            if size <= max_candidates:
                picked = (
                    window.orderBy("x").limit(k - below).select(F.max("x").alias("v")).first()["v"]
                )
                return int(picked)
            width = max(1, math.ceil((hi - lo + 1) / buckets))
            hist = sorted(
                (int(r["b"]), int(r["c"]))
                for r in window.groupBy(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).alias("b"))
                .agg(F.count(F.lit(1)).alias("c"))
                .collect()
            )
            for b, c in hist:
                if below + c >= k:
                    lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                    break
                below += c
    finally:
        values.unpersist()
