"""Text rendering shared by messages and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(t: Column) -> Column:
    """Shortest decimal that reads back to the same double, with a fraction digit.

    Spark prints large and tiny doubles in exponent form (``1.0E7``); those are
    expanded to plain decimals.
    """
    s = t.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(t.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ".0"
    )
    return F.when(s.contains("E") & expanded.isNotNull(), expanded).otherwise(s)


def threshold_text(t: Column, threshold_type: Column) -> Column:
    """Threshold as shown in messages: integer for ``long``, decimal otherwise."""
    return F.when(threshold_type == F.lit("long"), t.cast("bigint").cast("string")).otherwise(double_text(t))
