"""Alerting jobs over stored probe tables.

Each function takes DataFrames (and plain parameters) and returns a
DataFrame; reading and writing is left to the caller.  All of them run the
rules through :func:`flipwatch.operators.detect.evaluate`, so every rule of a
job shares one shuffle of the samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.functions.text import threshold_text
from flipwatch.functions.windows import fixed_divisor_average, k_of_n_hits, last_n, reaches
from flipwatch.operators.detect import PAYLOAD_TIMES, Evaluated, alerts, evaluate, sample_clock
from flipwatch.operators.layout import DEFAULT_SKEW, SkewPolicy, drop_layout, layout_series
from flipwatch.rules import (
    BUILTIN_MESSAGES,
    BUILTIN_NAMES,
    KOfNRule,
    Rule,
    builtin_rule,
    standard_pack,
)
from flipwatch.schema import ALERT_COLUMNS, CLEAR_LEVEL, ORDER_COLUMN, RAISE_LEVEL, SERIES_KEYS

KEYS = list(SERIES_KEYS)


def _ev(samples: DataFrame, rules: Sequence[Rule], skew: SkewPolicy, **kw) -> Evaluated:
    carry = kw.pop("carry", ["timestamp"])
    return evaluate(samples, rules, carry=carry, skew=skew, **kw)


def alert_table(samples: DataFrame, rules: Sequence[Rule] | None = None, *, clock: Column | None = None,
                skew: SkewPolicy = DEFAULT_SKEW, with_type: bool = False) -> DataFrame:
    """Every raise and clear of ``rules`` (default: the standard pack).

    ``clock`` defaults to the triggering sample's payload time, so replays of
    the same table give the same alerts.
    """
    rules = list(rules) if rules is not None else standard_pack()
    out = alerts(_ev(samples, rules, skew), sample_clock() if clock is None else clock)
    cols = list(ALERT_COLUMNS) + (["threshold_type"] if with_type else [])
    return out.select(*cols)


def verdict_table(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                  skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per sample: series key, ``seq`` and a never-null ``v_<rule>`` per rule."""
    rules = list(rules) if rules is not None else standard_pack()
    ev = _ev(samples, rules, skew, carry=[])
    return ev.frame.select(
        "seq", *KEYS, *[F.col(ev.verdict(i)).alias(f"v_{r.name}") for i, r in enumerate(rules)]
    )


def state_change_table(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                       skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per (rule, sample): the verdict (``exceeded``) and whether it flipped (``changed``)."""
    rules = list(rules) if rules is not None else standard_pack()
    ev = _ev(samples, rules, skew, carry=[])
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(ev.verdict(i)).alias("exceeded"),
                 F.col(ev.changed(i)).alias("changed"))
        for i, r in enumerate(rules)
    ])
    return ev.frame.select("seq", F.inline(per_rule)).select("rule", "seq", "exceeded", "changed")


def route_transitions(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                      skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Flipped (rule, sample) pairs routed to ``raise`` or ``clear``; the rest dropped."""
    changes = state_change_table(samples, rules, skew=skew)
    return changes.filter("changed").select(
        "rule", "seq", F.when(F.col("exceeded"), F.lit("raise")).otherwise(F.lit("clear")).alias("route")
    )


def sample_breaches(samples: DataFrame) -> DataFrame:
    """Per sample, each built-in rule's test on that sample alone (no window).

    ``sla_pct`` is ``100 - es``, not clamped.  ``b_davg`` tests the single
    delay against the moving-average threshold.
    """
    cols = [F.col("seq"), F.try_subtract(F.lit(100).cast("bigint"), F.col("es")).alias("sla_pct")]
    for name in BUILTIN_NAMES:
        rule = builtin_rule(name)
        if isinstance(rule, KOfNRule):
            test = rule.breach()
        else:
            test = reaches(F.col(rule.metric), rule.threshold)
        cols.append(test.alias(f"b_{name}"))
    return samples.select(*cols)


def series_key(samples: DataFrame, threshold: float) -> DataFrame:
    """Each sample keyed by its series and a rule threshold."""
    return samples.select(
        "seq", F.col("record_key").alias("stream_id"), "task_id", "monitor_id",
        F.lit(float(threshold)).alias("threshold"),
    )


def _window_frame(samples: DataFrame, columns: Sequence[str], halo: int, skew: SkewPolicy):
    needed = KEYS + [ORDER_COLUMN] + [c for c in columns if c not in KEYS and c != ORDER_COLUMN]
    laid, parts = layout_series(samples.select(*needed), KEYS, ORDER_COLUMN, halo, skew)
    return laid, Window.partitionBy(*parts).orderBy(ORDER_COLUMN)


def k_of_n(samples: DataFrame, breach: Column, breach_inputs: Sequence[str], k: int, n: int, *,
           skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per sample: breaching samples in its window (``hits``) and ``hits >= k``."""
    laid, w = _window_frame(samples, breach_inputs, n, skew)
    out = laid.select("*", k_of_n_hits(breach, w, n).alias("hits"))
    return drop_layout(out).select("seq", "hits", (F.col("hits") >= F.lit(k)).alias("verdict"))


def moving_average(samples: DataFrame, metric: str = "davg", n: int = 6, threshold: float = 150.0, *,
                   skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per sample: the fixed-divisor average of the last ``n`` values and its verdict."""
    laid, w = _window_frame(samples, [metric], n, skew)
    out = laid.select("*", fixed_divisor_average(F.col(metric).cast("double"), w, n).alias("avg_n"))
    return drop_layout(out).select("seq", "avg_n", reaches(F.col("avg_n"), threshold).alias("verdict"))


def sliding_last_n(samples: DataFrame, n: int = 15, *, skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per sample: the seqs of its window, newest first (at most ``n``)."""
    laid, w = _window_frame(samples, [], n, skew)
    out = laid.select("*", F.reverse(F.collect_list("seq").over(last_n(w, n))).alias("window_seqs"))
    return drop_layout(out).select("seq", "window_seqs")


def latest_samples(samples: DataFrame, n: int = 15, columns: Sequence[str] = ("es", "rate", "davg")) -> DataFrame:
    """The ``n`` newest samples of every series, ``pos`` 1 for the newest.

    Planned as a per-group limit: each task keeps only its ``n`` newest rows
    per series before the shuffle, so a hot series moves ``n`` rows per task.
    """
    w = Window.partitionBy(*KEYS).orderBy(F.col("seq").desc())
    ranked = samples.select(*KEYS, "seq", *columns).withColumn("pos", F.row_number().over(w))
    return ranked.filter(F.col("pos") <= F.lit(n)).select(*KEYS, F.col("pos").cast("int"), "seq", *columns)


def current_state(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                  skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per series and rule: verdict and flip at the series' last sample."""
    rules = list(rules) if rules is not None else standard_pack()
    ev = _ev(samples, rules, skew, carry=[])
    last = ev.frame.groupBy(*KEYS).agg(
        F.max("seq").alias("last_seq"),
        F.max_by(
            F.struct(*[F.struct(F.col(ev.verdict(i)).alias("e"), F.col(ev.changed(i)).alias("c"))
                       for i in range(len(rules))]),
            "seq",
        ).alias("_s"),
    )
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"_s.col{i + 1}.e").alias("exceeded"),
                 F.col(f"_s.col{i + 1}.c").alias("changed"))
        for i, r in enumerate(rules)
    ])
    return last.select(*KEYS, "last_seq", F.inline(per_rule)).select(
        *KEYS, "rule", "exceeded", "changed", "last_seq"
    )


def alert_counts(alert_rows: DataFrame, rule_names: Sequence[str] = BUILTIN_NAMES) -> DataFrame:
    """Per rule: raises, clears and series whose last alert is a raise."""
    series = ["stream_id", "task_id", "monitor_id"]
    per_series = alert_rows.groupBy(*series, "rule").agg(
        F.count_if(F.col("level") == RAISE_LEVEL).alias("r"),
        F.count_if(F.col("level") == CLEAR_LEVEL).alias("c"),
        F.max_by("level", "seq").alias("last_level"),
    )
    per_rule = per_series.groupBy("rule").agg(
        F.sum("r").alias("raises"), F.sum("c").alias("clears"),
        F.count_if(F.col("last_level") == RAISE_LEVEL).alias("open_series"),
    )
    names = alert_rows.sparkSession.createDataFrame([(n,) for n in rule_names], "rule string")
    return names.join(per_rule, "rule", "left").select(
        "rule", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("raises", "clears", "open_series")]
    )


def alert_summary_by_series(alert_rows: DataFrame) -> DataFrame:
    """Per series and rule with alerts: counts, first raise, last alert, open flag."""
    return alert_rows.groupBy("stream_id", "task_id", "monitor_id", "rule").agg(
        F.count_if(F.col("level") == RAISE_LEVEL).cast("long").alias("raises"),
        F.count_if(F.col("level") == CLEAR_LEVEL).cast("long").alias("clears"),
        F.min(F.when(F.col("level") == RAISE_LEVEL, F.col("seq"))).alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (F.max_by("level", "seq") == RAISE_LEVEL).alias("open"),
    )


def _with_series_length(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``_len``, the number of samples of the row's series, matched by the series keys."""
    sizes = samples.groupBy(*[F.col(k).alias(f"_of_{k}") for k in KEYS]).agg(F.count(F.lit(1)).alias("_len"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in KEYS])
    return rows.join(sizes, same, "left")


def alert_episodes(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                   skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Each raise paired with the clear that ends it, and its length in samples.

    Raises and clears of a series and rule alternate, so the next alert ends an episode.
    Positions come from the rule evaluation itself, and open episodes run to the series'
    sample count.
    """
    ev = _ev(samples, rules or standard_pack(), skew, carry=[], with_position=True)
    flips = alerts(ev, F.lit(None).cast("timestamp"), extra=["position", "record_key"])
    w = Window.partitionBy(*KEYS, "rule").orderBy("seq")
    episodes = flips.select(
        *KEYS, "rule", "seq", "level", "position",
        F.lead("seq").over(w).alias("clear_seq"), F.lead("position").over(w).alias("_end"),
    ).filter(F.col("level") == RAISE_LEVEL)
    return _with_series_length(episodes, samples).select(
        "rule", F.col("seq").alias("raise_seq"), F.col("record_key").alias("stream_id"), "monitor_id", "task_id", "clear_seq",
        (F.coalesce("_end", F.col("_len") + 1) - F.col("position")).cast("long").alias("samples"),
    )


def alert_incidents(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                    skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Unbroken runs of samples at which at least one rule is violated, with those rules.

    Every rule of an incident is raised within it, so the samples at which a verdict flips
    tell where incidents start and end and what they violate; only those are grouped.
    """
    rules = list(rules) if rules is not None else standard_pack()
    ev = _ev(samples, rules, skew, carry=[], with_position=True)
    verdicts = [(F.col(ev.verdict(i)), F.col(ev.changed(i))) for i in range(len(rules))]
    now = reduce(lambda a, b: a | b, [v for v, _ in verdicts])
    before = reduce(lambda a, b: a | b, [v != c for v, c in verdicts])
    place = F.struct("seq", "position")
    flips = ev.frame.filter(reduce(lambda a, b: a | b, [c for _, c in verdicts])).select(
        *KEYS, "seq", F.when(now & ~before, place).alias("start"), F.when(~now, place).alias("end"),
        *[(v & c).alias(f"_r{i}") for i, (v, c) in enumerate(verdicts)],
    )
    so_far = Window.partitionBy(*KEYS).orderBy("seq")
    incidents = flips.withColumn("start", F.last("start", ignorenulls=True).over(so_far)).groupBy(*KEYS, "start").agg(
        F.max("end").alias("end"), *[F.bool_or(f"_r{i}").alias(f"_r{i}") for i in range(len(rules))])
    names = F.array(*[F.when(F.col(f"_r{i}"), F.lit(r.name)) for i, r in enumerate(rules)])
    return _with_series_length(incidents, samples).select(
        F.col("start.seq").alias("start_seq"), F.col("record_key").alias("stream_id"), "monitor_id", "task_id",
        F.col("end.seq").alias("end_seq"),
        (F.coalesce("end.position", F.col("_len") + 1) - F.col("start.position")).cast("long").alias("samples"),
        F.array_sort(F.array_compact(names)).alias("rules"),
    )


def account_violation_report(samples: DataFrame, rules: Sequence[Rule] | None = None, *,
                             skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Per account, UTC day and rule: how many samples were in violation, and of how many series.

    The day is null where the payload time is null or outside the years 1 to 9999.
    """
    rules = list(rules) if rules is not None else standard_pack()
    ev = _ev(samples, rules, skew, carry=["account_id", "timestamp"])
    days = F.floor(F.col("timestamp") / 86_400_000).cast("int")
    day = F.when(F.col("timestamp").between(*PAYLOAD_TIMES), F.date_from_unix_date(days))
    hits = [f"_n{i}" for i in range(len(rules))]
    per_series = ev.frame.groupBy("account_id", day.alias("day"), *KEYS).agg(
        F.count(F.lit(1)).alias("samples"), *[F.count_if(ev.verdict(i)).alias(n) for i, n in enumerate(hits)])
    per_day = per_series.groupBy("account_id", "day").agg(
        F.sum("samples").alias("samples"),
        *[F.struct(F.sum(n).alias("violating"), F.count_if(F.col(n) > 0).alias("series_hit")).alias(n) for n in hits])
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"{n}.violating").alias("violating"), F.col(f"{n}.series_hit").alias("series_hit"))
        for r, n in zip(rules, hits)
    ])
    return per_day.select("account_id", "day", "samples", F.inline(per_rule)).select(
        "account_id", "day", "rule", "samples", "violating", "series_hit",
        (F.lit(100.0) * F.col("violating") / F.col("samples")).alias("violating_pct"))


def silent_open_alerts(samples: DataFrame, data_end_micros: int | None, silent_hours: float,
                       rules: Sequence[Rule] | None = None, *, skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Open alerts of series not heard of for more than ``silent_hours`` before the data's end.

    ``samples`` also needs ``append_ts``, the time at which each one reached the topic.
    """
    series = ["stream_id", "monitor_id", "task_id"]
    last = alert_table(samples, rules, skew=skew).groupBy(*series, "rule").agg(F.max(F.struct("seq", "level")).alias("last"))
    heard = samples.groupBy(F.col("record_key").alias("_s"), F.col("monitor_id").alias("_m"), F.col("task_id").alias("_t")).agg(
        F.max("append_ts").alias("last_heard"))
    silent = heard.filter(F.lit(data_end_micros) - F.unix_micros("last_heard") > F.lit(int(silent_hours * 3_600_000_000)))
    same = F.col("stream_id").eqNullSafe(F.col("_s")) & F.col("monitor_id").eqNullSafe(F.col("_m")) & F.col("task_id").eqNullSafe(F.col("_t"))
    return last.filter(F.col("last.level") == RAISE_LEVEL).join(silent, same).select(
        "rule", F.col("last.seq").alias("raise_seq"), *series, "last_heard")


def alerts_after(samples: DataFrame, cutoff_seq: int, rules: Sequence[Rule] | None = None, *,
                 clock: Column | None = None, skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Alerts for samples with ``seq > cutoff_seq`` only.

    Earlier samples still fill windows and set the previous verdict, but only
    the last ``max window`` of them per series are read into the shuffle: a
    per-series limit keeps them before the exchange.
    """
    rules = list(rules) if rules is not None else standard_pack()
    history = max(r.window for r in rules)
    newer = samples.filter(F.col("seq") > F.lit(cutoff_seq))
    w = Window.partitionBy(*KEYS).orderBy(F.col("seq").desc())
    older = (
        samples.filter(F.col("seq") <= F.lit(cutoff_seq))
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= F.lit(history))
        .drop("_r")
    )
    out = alert_table(newer.unionByName(older), rules, clock=clock, skew=skew)
    return out.filter(F.col("seq") > F.lit(cutoff_seq))


def alerts_per_run(samples: DataFrame, runs: dict[str, list[Rule]], *,
                   skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Raises and clears per (run, rule), all runs evaluated in one pass.

    Rule instances shared by several runs (same rule and threshold) are
    evaluated once; counting needs no alert rows, only a global aggregate of
    the flip columns.
    """
    distinct: list[Rule] = []
    index: dict[tuple, int] = {}
    for rules in runs.values():
        for r in rules:
            key = (r.state_tag(),)
            if key not in index:
                index[key] = len(distinct)
                distinct.append(r)
    ev = _ev(samples, distinct, skew, carry=[])
    counts = ev.frame.agg(*[
        agg
        for i in range(len(distinct))
        for agg in (
            F.count_if(F.col(ev.changed(i)) & F.col(ev.verdict(i))).alias(f"r{i}"),
            F.count_if(F.col(ev.changed(i)) & ~F.col(ev.verdict(i))).alias(f"c{i}"),
        )
    ])
    rows = F.array(*[
        F.struct(F.lit(run).alias("run_name"), F.lit(r.name).alias("rule"),
                 F.col(f"r{index[(r.state_tag(),)]}").cast("long").alias("raises"),
                 F.col(f"c{index[(r.state_tag(),)]}").cast("long").alias("clears"))
        for run, rules in runs.items() for r in rules
    ])
    return counts.select(F.inline(rows))


def builtin_texts(rule: Column, threshold: Column) -> tuple[Column, Column]:
    """Raise and clear text of the built-in rule that ``rule`` names, with a threshold given as text."""

    def text(which: int) -> Column:
        expr = None
        for name in BUILTIN_NAMES:
            template = (BUILTIN_MESSAGES[name].raise_text, BUILTIN_MESSAGES[name].clear_text)[which]
            head, _, tail = template.partition("{t}")
            piece = F.concat(F.lit(head), threshold, F.lit(tail))
            expr = F.when(rule == name, piece) if expr is None else expr.when(rule == name, piece)
        return expr

    return text(0), text(1)


def render_rule_messages(settings: DataFrame) -> DataFrame:
    """Raise and clear texts of each built-in settings row, with its threshold."""
    builtin = settings.filter((F.col("kind") == "builtin") & F.col("rule").isin(*BUILTIN_NAMES))
    raised, cleared = builtin_texts(F.col("rule"), threshold_text(F.col("threshold").cast("double"), F.col("threshold_type")))
    return builtin.select("setting_id", "rule", raised.alias("raise_msg"), cleared.alias("clear_msg"))


def alert_flapping(samples: DataFrame, k: int = 3, window: int = 60, rules: Sequence[Rule] | None = None, *,
                   skew: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Series and rules with more than ``k`` flips within some ``window`` samples.

    Returns the most flips in one window, the ``seq`` at which a window first holds more
    than ``k``, and all flips.  A window's count rises only at a flip, so the flips alone,
    with their positions in the series, tell all three.
    """
    ev = _ev(samples, rules or standard_pack(), skew, with_position=True)
    flips = alerts(ev, sample_clock(), extra=["position"])
    series = ["stream_id", "monitor_id", "task_id", "rule"]
    recent = Window.partitionBy(*series).orderBy("position").rangeBetween(1 - window, 0)
    return (
        flips.select(*series, "seq", "position").withColumn("n", F.count(F.lit(1)).over(recent))
        .groupBy(*series)
        .agg(F.max("n").alias("max_flips"), F.min(F.when(F.col("n") > k, F.col("seq"))).alias("first_seq"),
             F.count(F.lit(1)).alias("flips"))
        .where(F.col("max_flips") > k)
    )
