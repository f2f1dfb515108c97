"""Rule evaluation over stored tables.

:func:`evaluate` computes, for every sample, each rule's verdict over the
window ending at it and whether that verdict flipped.  All rules share one
shuffle: samples are partitioned by series (and block, see
:mod:`flipwatch.operators.layout`), sorted by the order column once, and every
rule is a window expression over that single sorted partition.

:func:`alerts` turns the flips into alert rows, :func:`detect` does both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flipwatch.functions.windows import (
    fixed_divisor_average,
    k_of_n_hits,
    reaches,
    window_records,
)
from flipwatch.operators.layout import (
    DEFAULT_SKEW,
    SkewPolicy,
    drop_layout,
    layout_series,
    series_position,
)
from flipwatch.rules import (
    KOfNRule,
    MovingAverageRule,
    Rule,
    WindowPredicateRule,
    measure,
    rendered_messages,
)
from flipwatch.schema import ALERT_COLUMNS, CLEAR_LEVEL, ORDER_COLUMN, RAISE_LEVEL, SERIES_KEYS


@dataclass(frozen=True)
class Evaluated:
    """Per-sample verdicts: ``frame`` with a verdict and a flip column per rule."""

    frame: DataFrame
    rules: tuple[Rule, ...]
    keys: tuple[str, ...]
    order: str

    def verdict(self, i: int) -> str:
        return f"_v{i}"

    def changed(self, i: int) -> str:
        return f"_c{i}"


def rule_measure(rule: Rule, w: Window) -> Column:
    """The window statistic a rule decides on: hits, average or predicate value."""
    if isinstance(rule, KOfNRule):
        return k_of_n_hits(rule.breach(), w, rule.n)
    if isinstance(rule, MovingAverageRule):
        return fixed_divisor_average(measure(rule.metric).cast("double"), w, rule.n)
    if isinstance(rule, WindowPredicateRule):
        return rule.column_predicate(window_records(list(rule.columns), w, rule.n))
    raise TypeError(f"unsupported rule {rule!r}")


def rule_decision(rule: Rule, stat: Column) -> Column:
    """Never-null verdict from the statistic of :func:`rule_measure`."""
    if isinstance(rule, KOfNRule):
        return stat >= F.lit(rule.k)
    if isinstance(rule, MovingAverageRule):
        return reaches(stat, rule.threshold)
    return F.coalesce(stat, F.lit(False))


def evaluate(samples: DataFrame, rules: Sequence[Rule], *, keys: Sequence[str] = SERIES_KEYS,
             order: str = ORDER_COLUMN, carry: Sequence[str] = (), previous: Sequence[str] = (), with_stats: bool = False,
             with_position: bool = False, skew: SkewPolicy = DEFAULT_SKEW) -> Evaluated:
    """Verdict ``_v<i>`` and flip ``_c<i>`` of every rule for every sample.

    Only the key, order, ``carry`` and rule input columns are shuffled.
    ``order`` must be unique within a series.  ``with_stats`` keeps each
    rule's window statistic as ``_m<i>`` (hits, average or predicate value);
    ``with_position`` adds ``position``, the 1-based place in the series, and
    ``previous`` the values of some carried columns at the sample before, as ``_p_<column>``.
    """
    rules = tuple(rules)
    if not rules:
        raise ValueError("at least one rule is needed")
    keys = tuple(keys)
    needed: list[str] = list(keys) + [order]
    for name in list(carry) + [s for r in rules for s in r.sources]:
        if name not in needed:
            needed.append(name)
    halo = max(r.window for r in rules)
    laid, parts = layout_series(samples.select(*needed), keys, order, halo, skew)
    w = Window.partitionBy(*parts).orderBy(order)
    base = laid.select("*", series_position(w).alias("position")) if with_position else laid
    stats = base.select("*", *[rule_measure(r, w).alias(f"_m{i}") for i, r in enumerate(rules)])
    kept = base.columns + ([f"_m{i}" for i in range(len(rules))] if with_stats else [])
    verdicts = stats.select(
        *kept, *[rule_decision(r, F.col(f"_m{i}")).alias(f"_v{i}") for i, r in enumerate(rules)]
    )
    flips = verdicts.select(
        "*",
        *[
            (F.col(f"_v{i}") != F.coalesce(F.lag(f"_v{i}", 1).over(w), F.lit(False))).alias(f"_c{i}")
            for i in range(len(rules))
        ],
        *[F.lag(c, 1).over(w).alias(f"_p_{c}") for c in previous],
    )
    return Evaluated(drop_layout(flips), rules, keys, order)


# First and last millisecond of the years 1 and 9999.
PAYLOAD_TIMES = (-62_135_596_800_000, 253_402_300_799_999)


def alert_time(clock: Column | None, spark: SparkSession) -> Column:
    """Format an alert clock as ``yyyy-MM-ddTHH:mmZ`` in UTC, whatever the session zone.

    The text is built from the minutes since 1970, so that no local clock change touches it.
    """
    c = F.current_timestamp() if clock is None else clock
    minutes = F.floor(F.unix_micros(c) / 60_000_000)
    day = F.date_from_unix_date(F.floor(minutes / 1440).cast("int"))

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    of_day = F.pmod(minutes, F.lit(1440))
    return F.concat(day.cast("string"), F.lit("T"), two(F.floor(of_day / 60)), F.lit(":"), two(of_day % 60), F.lit("Z"))


def sample_clock() -> Column:
    """Alert clock taken from the triggering sample's payload time (epoch ms).

    Null for a time outside the years 1 to 9999.
    """
    return F.when(F.col("timestamp").between(*PAYLOAD_TIMES), F.timestamp_millis(F.col("timestamp")))


def alerts(ev: Evaluated, clock: Column | None = None, *, extra: Sequence[str] = ()) -> DataFrame:
    """One alert row per (rule, sample) whose verdict flipped.

    ``clock`` gives the alert time (default: the wall clock when the job runs).
    After the alert columns come ``threshold_type`` (how the threshold
    prints), ``rule_no`` (the rule's place among the evaluated ones, from 0)
    and the ``extra`` columns of the evaluated frame.
    """
    spark = ev.frame.sparkSession
    items = []
    for i, rule in enumerate(ev.rules):
        raise_msg, clear_msg = rendered_messages(rule)
        v = F.col(ev.verdict(i))
        items.append(
            F.when(
                F.col(ev.changed(i)),
                F.struct(
                    F.lit(rule.name).alias("rule"),
                    F.when(v, F.lit(RAISE_LEVEL)).otherwise(F.lit(CLEAR_LEVEL)).alias("level"),
                    F.lit(rule.category).alias("cat"),
                    F.when(v, F.lit(raise_msg)).otherwise(F.lit(clear_msg)).alias("msg"),
                    F.lit(float(rule.threshold)).alias("threshold"),
                    F.lit(rule.threshold_type).alias("threshold_type"),
                    F.lit(i).alias("rule_no"),
                ),
            )
        )
    any_flip = reduce(lambda a, b: a | b, [F.col(ev.changed(i)) for i in range(len(ev.rules))])
    flipped = ev.frame.filter(any_flip)
    a = flipped.select(
        "*", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_a")
    )
    return a.select(
        F.col("_a.rule").alias("rule"),
        F.col(ev.order).alias("seq"),
        alert_time(clock, spark).alias("ts"),
        F.col("_a.level").cast("int").alias("level"),
        F.col("_a.cat").alias("cat"),
        F.col("_a.msg").alias("msg"),
        F.col("record_key").alias("stream_id"),
        F.col("monitor_id").cast("long").alias("monitor_id"),
        F.col("task_id").cast("long").alias("task_id"),
        F.col("_a.threshold").cast("double").alias("threshold"),
        F.col("_a.threshold_type").alias("threshold_type"),
        F.col("_a.rule_no").alias("rule_no"),
        *[F.col(c) for c in extra],
    )


def detect(samples: DataFrame, rules: Sequence[Rule], *, clock: Column | None = None,
           keys: Sequence[str] = SERIES_KEYS, order: str = ORDER_COLUMN,
           skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Alert rows (see :data:`flipwatch.schema.ALERT_SCHEMA`) for a probe table.

    ``clock`` may read the payload ``timestamp`` column (see
    :func:`sample_clock`), which is carried through the shuffle.
    """
    carry = ["timestamp"] if "timestamp" in samples.columns else []
    ev = evaluate(samples, rules, keys=keys, order=order, carry=carry, skew=skew)
    return alerts(ev, clock).select(*ALERT_COLUMNS)
