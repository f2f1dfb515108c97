"""Running totals over ordered rows that no single task has to see."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.session import ensure_checkpoint_dir


def with_running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with the total of each of ``values`` up to and including each row of its group.

    Rows are dealt out by ranges of ``group`` and ``order``, summed within their range, and
    raised by the totals of the ranges before it, so a group may be of any size.  ``group``
    and ``order`` together must be unique, and ``group`` must not be null.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    group = list(group)
    # Stored, so that each row stays in its range when the totals are worked out.
    ranged = rows.withColumns(values).repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(*group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.withColumns({v: F.sum(v).over(within) for v in values}).join(before, [*group, "_range"])
    return totals.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values}).drop("_range", *[f"_before_{v}" for v in values])
