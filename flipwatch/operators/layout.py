"""Series layout: how the rows of each series are spread over window tasks.

Every rule is an ordered fold over one series, so a window operator has to see
a series' rows together and in order.  Partitioning by the series key alone
puts a hot series - one that may hold a third of all rows - into a single
task.  :func:`layout_series` therefore cuts every series above a size limit
into blocks of consecutive samples, and copies the last ``halo`` samples of
each block in front of the next one.  A window of up to ``halo`` samples, and
the verdict of the sample just before a block, are then exact inside every
block, and each block is an independent window partition.

The cut needs each hot row's position in its series.  It is computed without
gathering the series: rows are bucketed by ranges of the order column (at
most ``block_rows`` distinct positions per bucket, since the order column is
unique within a series), bucket sizes are counted with a partial aggregate,
a running sum over the small count table gives each bucket's first position,
and a ``row_number`` inside the bucket finishes the job.

Series at or below the limit keep block 0 and no copies, so on data without
hot series the plan is a plain window partitioned by the series key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
HALO = "_halo"
POSITION = "_pos"


@dataclass(frozen=True)
class SkewPolicy:
    """When and how to cut hot series.

    ``max_series_rows``: a series with more rows is cut into blocks.
    ``block_rows``: samples per block (at least the largest window).
    ``broadcast_limit``: the list of hot series is broadcast only while it has
    at most this many entries; it can never exceed ``rows / max_series_rows``.
    ``enabled``: False keeps one window partition per series.
    """

    max_series_rows: int = 2_000_000
    block_rows: int = 1_000_000
    broadcast_limit: int = 100_000
    enabled: bool = True


DEFAULT_SKEW = SkewPolicy()


def _null_safe_on(left: Sequence[str], right: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def layout_series(df: DataFrame, keys: Sequence[str], order: str, halo: int,
                  policy: SkewPolicy = DEFAULT_SKEW) -> tuple[DataFrame, list[str]]:
    """Add block columns; return the frame and the window partition columns.

    The result has the input columns plus ``_blk`` (block id, 0 for series
    that are not cut), ``_halo`` (True for a copy that only feeds the windows
    of the next block and must be dropped afterwards) and ``_pos`` (1-based
    position in the series for rows of cut series, else null).  ``order``
    must be unique within a series.  Without hot series the partition
    columns are the keys alone, so later groupings by series reuse the
    window's partitioning.
    """
    keys = list(keys)
    parts = keys + [BLOCK]
    plain = (
        df.withColumn(BLOCK, F.lit(0).cast("long")).withColumn(HALO, F.lit(False))
        .withColumn(POSITION, F.lit(None).cast("long"))
    )
    if not policy.enabled:
        return plain, keys
    block_rows = max(int(policy.block_rows), int(halo), 1)

    hot_keys = [f"_hk{i}" for i in range(len(keys))]
    hot = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"))
        .filter(F.col("_n") > F.lit(policy.max_series_rows))
        .select(*[F.col(k).alias(h) for k, h in zip(keys, hot_keys)], "_lo")
    )
    n_hot = hot.count()
    if n_hot == 0:
        return plain, keys
    side = F.broadcast(hot) if n_hot <= policy.broadcast_limit else hot

    tagged = df.join(side, _null_safe_on(keys, hot_keys), "left").drop(*hot_keys)
    cold = (
        tagged.filter(F.col("_lo").isNull()).drop("_lo")
        .withColumn(BLOCK, F.lit(0).cast("long")).withColumn(HALO, F.lit(False))
        .withColumn(POSITION, F.lit(None).cast("long"))
    )

    hot_rows = (
        tagged.filter(F.col("_lo").isNotNull())
        .withColumn("_fb", F.floor((F.col(order) - F.col("_lo")) / F.lit(block_rows)).cast("long"))
        .drop("_lo")
    )
    off_keys = [f"_ok{i}" for i in range(len(keys))]
    bucket_first = (
        hot_rows.groupBy(*keys, "_fb").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_c").over(
                    Window.partitionBy(*keys).orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*[F.col(k).alias(o) for k, o in zip(keys, off_keys)], F.col("_fb").alias("_ofb"), "_off")
    )
    positioned = (
        hot_rows.join(bucket_first, _null_safe_on(keys, off_keys) & (F.col("_fb") == F.col("_ofb")), "inner")
        .drop(*off_keys, "_ofb")
        .withColumn(
            POSITION,
            (F.col("_off") + F.row_number().over(Window.partitionBy(*keys, "_fb").orderBy(order))).cast("long"),
        )
    )
    in_tail = ((F.col("_pos") - 1) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    blocks = (
        positioned
        .withColumn("_copy", F.explode(copies))
        .withColumn(BLOCK, (F.floor((F.col("_pos") - 1) / F.lit(block_rows)) + 1 + F.col("_copy")).cast("long"))
        .withColumn(HALO, F.col("_copy") == 1)
        .drop("_fb", "_off", "_copy")
    )
    return cold.unionByName(blocks), parts


def series_position(w) -> "F.Column":
    """1-based position of each row in its series (call inside a laid-out frame)."""
    return F.coalesce(F.col(POSITION), F.row_number().over(w).cast("long"))


def drop_layout(df: DataFrame) -> DataFrame:
    """Remove halo copies and the layout columns."""
    return df.filter(~F.col(HALO)).drop(BLOCK, HALO, POSITION)
