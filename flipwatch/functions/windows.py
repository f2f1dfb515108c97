"""Window expressions over one series, newest sample last in frame order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def last_n(w: WindowSpec, n: int) -> WindowSpec:
    """The frame of the current sample and up to ``n - 1`` earlier ones."""
    return w.rowsBetween(-(n - 1), 0)


def k_of_n_hits(breach: Column, w: WindowSpec, n: int) -> Column:
    """Breaching samples among the last ``n`` (fewer at the start of a series)."""
    return F.sum(F.when(breach, F.lit(1)).otherwise(F.lit(0))).over(last_n(w, n)).cast("int")


def fixed_divisor_average(x: Column, w: WindowSpec, n: int) -> Column:
    """Last ``n`` values added newest first, divided by ``n`` even when fewer.

    The additions happen in the same order as a newest-first loop, so results
    match bit for bit.  Missing positions at the start of a series add 0.0,
    which leaves the sum unchanged.  Null if any value in the window is null;
    NaN propagates.
    """
    terms = [x] + [F.coalesce(F.lag(x, j).over(w), F.lit(0.0)) for j in range(1, n)]
    total = reduce(lambda a, b: a + b, terms)
    nulls = F.sum(F.when(x.isNull(), F.lit(1)).otherwise(F.lit(0))).over(last_n(w, n))
    return F.when(nulls > 0, F.lit(None).cast("double")).otherwise(total.cast("double") / F.lit(float(n)))


def reaches(value: Column, threshold: float) -> Column:
    """``value >= threshold`` as a never-null boolean; null and NaN are false."""
    return F.coalesce((value >= F.lit(float(threshold))) & ~F.isnan(value), F.lit(False))


def window_records(columns: list[str], w: WindowSpec, n: int) -> Column:
    """The last ``n`` records (only ``columns``) as an array, newest first."""
    return F.reverse(F.collect_list(F.struct(*[F.col(c) for c in columns])).over(last_n(w, n)))
