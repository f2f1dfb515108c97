"""Reports that look for patterns in the probe history: thresholds, shared faults, sequences, baselines.

Series are as everywhere (see :mod:`flipwatch.plans.batch`), and samples count in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flipwatch.functions.windows import fixed_divisor_average, last_n
from flipwatch.operators.detect import PAYLOAD_TIMES, alerts, evaluate
from flipwatch.operators.layout import DEFAULT_SKEW, SkewPolicy, drop_layout, layout_series
from flipwatch.operators.totals import with_running_totals
from flipwatch.rules import KOfNRule, MovingAverageRule, builtin_pack, measure, standard_pack
from flipwatch.schema import ORDER_COLUMN, PROBE_FIELD_NAMES, RAISE_LEVEL, SERIES_KEYS

KEYS = list(SERIES_KEYS)


def distinct_measurements(*samples: DataFrame) -> DataFrame:
    """Each measurement of some probe tables once, with the number of its ``deliveries``.

    Rows that agree in ``record_key`` and all payload fields are deliveries of one
    measurement, wherever and whenever they arrived.  Nulls are equal, and so are NaNs.
    """
    values = ["record_key", *PROBE_FIELD_NAMES]
    every = reduce(DataFrame.unionByName, [s.select(*values) for s in samples])
    return every.groupBy(*values).agg(F.count(F.lit(1)).alias("deliveries"))


def _lower_is_stricter(rule: KOfNRule | MovingAverageRule) -> bool:
    return isinstance(rule, KOfNRule) and rule.comparison == "<="


def window_reach(rule: KOfNRule | MovingAverageRule, w: WindowSpec) -> Column:
    """The strictest threshold at which the window ending at a sample violates a rule.

    At least ``k`` samples of a window breach a threshold exactly if the ``k``-th most
    extreme one does.  Floors are negated, so that more is always stricter.  Null where no
    threshold is violated.
    """
    x = measure(rule.metric).cast("double")
    if isinstance(rule, MovingAverageRule):
        average = fixed_divisor_average(x, w, rule.n)
        return F.when(~F.isnan(average), average + F.lit(0.0))
    known = F.when(~F.isnan(x), (-x if _lower_is_stricter(rule) else x) + F.lit(0.0))
    return F.get(F.sort_array(F.collect_list(known).over(last_n(w, rule.n)), asc=False), F.lit(rule.k - 1))


def threshold_sweep(samples: DataFrame, rules: Sequence[KOfNRule | MovingAverageRule] | None = None, *,
                    skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """The alerts that every possible threshold of each rule would have given.

    One row for each rule and threshold at which some window starts to violate it:
    ``rule``, ``threshold``, ``raises``, ``clears`` and ``series_hit`` (series with a
    raise).  Thresholds in between give the counts of the next stricter row.

    A verdict flips between two samples for just those thresholds that lie between the
    reaches of their windows.  Each such range is one step up and one step down, and
    running totals over all steps, from the strictest threshold on, give the counts.
    """
    rules = list(rules) if rules is not None else standard_pack()
    needed = dict.fromkeys([*KEYS, ORDER_COLUMN, *[s for r in rules for s in r.sources]])
    laid, parts = layout_series(samples.select(*needed), KEYS, ORDER_COLUMN, max(r.window for r in rules), skew)
    w = Window.partitionBy(*parts).orderBy(ORDER_COLUMN)
    numbers = range(len(rules))
    reaches = laid.select("*", *[window_reach(r, w).alias(f"_m{i}") for i, r in enumerate(rules)])
    reaches = drop_layout(reaches.select("*", *[F.lag(f"_m{i}").over(w).alias(f"_p{i}") for i in numbers]))

    def step(i: int, reach: Column, raises: Column | int = 0, clears: Column | int = 0, series: int = 0) -> Column:
        counts = {"raises": raises, "clears": clears, "series_hit": series}
        return F.struct(F.lit(i).alias("rule_no"), reach.alias("reach"), *[
            (v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in counts.items()])

    def steps(i: int) -> Column:
        now, before = F.col(f"_m{i}"), F.col(f"_p{i}")
        up = F.coalesce(now > before, now.isNotNull())
        down = F.coalesce(now < before, before.isNotNull())
        up, down = (up & now.isNotNull()).cast("long"), (down & before.isNotNull()).cast("long")
        return F.when(up + down > 0, F.array(step(i, now, up, -down), step(i, before, -up, down)))

    flips = reaches.select(F.inline(F.flatten(F.array_compact(F.array(*map(steps, numbers))))))
    highest = reaches.groupBy(*KEYS).agg(*[F.max(f"_m{i}").alias(f"_m{i}") for i in numbers])
    series = highest.select(F.inline(F.array(*[step(i, F.col(f"_m{i}"), series=1) for i in numbers])))
    counts = ["raises", "clears", "series_hit"]
    changes = flips.union(series).where("reach IS NOT NULL").groupBy("rule_no", "reach").agg(*[F.sum(c).alias(c) for c in counts])
    # From the strictest threshold on, so the order is that of the negated reach.
    totals = with_running_totals(changes.withColumn("reach", -F.col("reach")), ["rule_no"], ["reach"], {c: F.col(c) for c in counts})
    lower = F.array(*[F.lit(_lower_is_stricter(r)) for r in rules])[F.col("rule_no")]
    return totals.select(
        F.array(*[F.lit(r.name) for r in rules])[F.col("rule_no")].alias("rule"),
        (F.when(lower, F.col("reach")).otherwise(-F.col("reach")) + F.lit(0.0)).alias("threshold"), *counts)


def faults(samples: DataFrame, rules: Sequence | None = None, *, skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Longest runs of samples of a series that violate a rule at one reflector.

    Columns: the series, ``rule``, ``reflector_id``, ``first_seq`` and ``last_seq``.
    """
    rules = list(rules) if rules is not None else standard_pack()
    ev = evaluate(samples, rules, carry=["reflector_id"], previous=["seq", "reflector_id"], skew=skew)
    here, there = F.col("reflector_id"), F.col("_p_reflector_id")
    same = F.coalesce(here == there, F.lit(False))

    def edges(i: int) -> Column:
        now, before = F.col(ev.verdict(i)), F.col(ev.verdict(i)) != F.col(ev.changed(i))
        goes_on, name = now & before & same, F.lit(rules[i].name).alias("rule")
        return F.array(
            F.when(before & there.isNotNull() & ~goes_on, F.struct(name, there.alias("at"), F.col("_p_seq").alias("place"), F.lit(True).alias("ends"))),
            F.when(now & here.isNotNull() & ~goes_on, F.struct(name, here.alias("at"), F.col("seq").alias("place"), F.lit(False).alias("ends"))))

    found = ev.frame.select(*KEYS, F.inline(F.array_compact(F.flatten(F.array(*map(edges, range(len(rules))))))))
    ordered = Window.partitionBy(*KEYS, "rule").orderBy("place", "ends")
    runs = found.withColumn("last_seq", F.lead("place").over(ordered)).where("NOT ends")
    ends = samples.groupBy(*[F.col(k).alias(f"_of_{k}") for k in KEYS]).agg(F.max("seq").alias("_end"))
    same_series = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in KEYS])
    return runs.join(ends, same_series).select(
        *KEYS, "rule", F.col("at").alias("reflector_id"), F.col("place").alias("first_seq"), F.coalesce("last_seq", "_end").alias("last_seq"))


def shared_faults(samples: DataFrame, min_series: int = 2, rules: Sequence | None = None, *, skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Faults that at least ``min_series`` series have at once, by the same rule and reflector.

    One row for each unbroken stretch of ``seq`` with so many faults and each series that
    has one anywhere in it: ``reflector_id``, ``rule``, ``start_seq``, ``end_seq`` and the
    series.

    Running totals over the starts and ends of faults tell where stretches begin, and
    number them.  A fault meets the stretches that begin between its own start and end, and
    the one that it starts in, so faults are never compared with each other.
    """
    group = ["rule", "reflector_id"]
    runs = faults(samples, rules, skew=skew)
    edges = runs.select("*", F.inline(F.array(
        F.struct(F.col("first_seq").alias("place"), F.lit(1).alias("step")), F.struct(F.col("last_seq").alias("place"), F.lit(-1).alias("step")))))
    edges = edges.withColumn("later", F.col("step") < 0)  # a fault holds both of its ends
    order = ["place", "later", *KEYS]
    active = with_running_totals(edges, group, order, {"active": F.col("step")})
    begins = ((F.col("step") == 1) & (F.col("active") == min_series)).cast("long")
    placed = with_running_totals(active, group, order, {"stretch": begins})
    ends = (F.col("step") == -1) & (F.col("active") == min_series - 1)
    stretches = placed.groupBy(*group, "stretch").agg(
        F.min(F.when((F.col("step") == 1) & (F.col("active") == min_series), F.col("place"))).alias("start_seq"),
        F.min(F.when(ends, F.col("place"))).alias("end_seq")).where("start_seq IS NOT NULL")
    first = F.when(F.col("step") == 1, F.col("stretch") + (F.col("active") < min_series).cast("long"))
    met = placed.groupBy(*group, *KEYS, "first_seq").agg(F.max(first).alias("first"), F.max("stretch").alias("last")).where("first <= last")
    members = met.select(*group, *KEYS, F.explode(F.sequence("first", "last")).alias("stretch")).distinct()
    return members.join(stretches, [*group, "stretch"]).select(
        "reflector_id", "rule", "start_seq", "end_seq", F.col("record_key").alias("stream_id"), "monitor_id", "task_id")


def alert_sequences(samples: DataFrame, rule_names: Sequence[str], max_samples: int, *, skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Raises of the first rule that those of the others follow, in order and soon enough.

    From each raise of a rule the next one of the following rule counts, at a later sample
    of the series.  Returned where the last lies at most ``max_samples`` samples after the
    first: ``start_seq``, the series, ``seqs`` of all raises and ``samples`` between first and last.
    """
    ev = evaluate(samples, builtin_pack(only=tuple(dict.fromkeys(rule_names))), with_position=True, skew=skew)
    raises = alerts(ev, F.lit(None).cast("timestamp"), extra=["position"]).where(F.col("level") == RAISE_LEVEL)
    series = ["stream_id", "monitor_id", "task_id"]
    # Seen from the end of a series, what follows a raise is already known.
    later = Window.partitionBy(*series).orderBy(F.col("position").desc()).rangeBetween(Window.unboundedPreceding, -1)
    found = raises.select(*series, "rule", "seq", "position")
    for i, name in reversed(list(enumerate(rule_names))):
        own = F.array("seq")
        if i == len(rule_names) - 1:
            chain = F.struct(F.col("position").alias("end"), own.alias("seqs"))
        else:
            following = F.last(f"_chain{i + 1}", ignorenulls=True).over(later)
            found = found.withColumn("_next", following)
            chain = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next.end").alias("end"), F.concat(own, "_next.seqs").alias("seqs")))
        found = found.withColumn(f"_chain{i}", F.when(F.col("rule") == name, chain))
    distance = F.col("_chain0.end") - F.col("position")
    return found.where(F.col("_chain0").isNotNull() & (distance <= max_samples)).select(
        F.col("seq").alias("start_seq"), *series, F.col("_chain0.seqs").alias("seqs"), distance.cast("long").alias("samples"))


def long_window_quantiles(samples: DataFrame, days: int = 3, metric: str = "davg", quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                          sketch_size: int = 1600) -> DataFrame:
    """Quantiles of a metric of every series over the last ``days`` days, for each day with a sample.

    Values are summed up once, in a sketch for each series and day, and every window merges
    the sketches of its days.  With the default size a quantile is off by about 0.002 in
    rank.  Returns the series, ``day``, ``samples`` (values that are neither null nor NaN)
    and ``p50``, ``p95``, ``p99`` or as ``quantiles`` says.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400_000).cast("int"))
    x = F.col(metric).cast("double")
    known = samples.where(F.col("timestamp").between(*PAYLOAD_TIMES)).select(*KEYS, day.alias("day"), F.when(~F.isnan(x), x).alias("x"))
    daily = known.groupBy(*KEYS, "day").agg(F.count("x").alias("samples"), F.kll_sketch_agg_double("x", F.lit(sketch_size)).alias("sketch"))
    reached = daily.select(*KEYS, "samples", "sketch", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("day", i))))
    merged = reached.groupBy(*KEYS, F.col("col").alias("day")).agg(
        F.min("pos").alias("pos"), F.sum("samples").alias("samples"),
        F.kll_merge_agg_double(F.when(F.col("samples") > 0, F.col("sketch"))).alias("sketch"))
    return merged.where("pos = 0").select(
        F.col("record_key").alias("stream_id"), "monitor_id", "task_id", "day", "samples",
        *[F.when(F.col("samples") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(float(q)))).alias(f"p{q * 100:g}") for q in quantiles])
