"""Reports over a stored alert topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipwatch.functions.text import threshold_text
from flipwatch.operators.detect import alert_time
from flipwatch.plans.batch import builtin_texts
from flipwatch.rules import AS_CODED_SLA_MESSAGES, BUILTIN_DEFAULTS, BUILTIN_MESSAGES, BUILTIN_NAMES, DEFAULT_CATEGORY
from flipwatch.schema import CLEAR_LEVEL, RAISE_LEVEL


def _pattern(template: str) -> str:
    head, _, tail = template.partition("{t}")

    def esc(s: str) -> str:
        return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)

    return "^" + esc(head) + "-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?" + esc(tail) + "$"


def rule_from_message(msg: Column) -> Column:
    """Built-in rule named by an alert text (either wording of the SLA rule)."""
    expr = None
    for name in BUILTIN_NAMES:
        texts = [BUILTIN_MESSAGES[name].raise_text, BUILTIN_MESSAGES[name].clear_text]
        if name == "sla":
            texts += [AS_CODED_SLA_MESSAGES.raise_text, AS_CODED_SLA_MESSAGES.clear_text]
        cond = None
        for t in texts:
            c = msg.rlike(_pattern(t))
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def open_alerts_from_log(alert_rows: DataFrame) -> DataFrame:
    """Raised and not yet cleared, per series, threshold and rule.

    The rule is recognised from the message text; alerts of user rules (whose
    texts are free) are told apart by their category.  The latest raise or clear of
    each group decides; a repeated delivery of a raise leaves it open.
    """
    tagged = alert_rows.where(F.col("level").isin(RAISE_LEVEL, CLEAR_LEVEL)).withColumn("rule", F.coalesce(rule_from_message(F.col("msg")), F.concat(F.lit("custom:"), F.coalesce(F.col("cat"), F.lit("")))))
    latest = tagged.groupBy("stream_id", "monitor_id", "task_id", "threshold", "rule").agg(
        F.max_by(F.struct("level", "seq", "ts", "cat", "msg"), "seq").alias("_last")
    )
    return latest.filter(F.col("_last.level") == RAISE_LEVEL).select(
        "rule", "stream_id", "monitor_id", "task_id", "threshold",
        F.col("_last.seq").alias("raised_seq"), F.col("_last.ts").alias("raised_ts"),
        F.col("_last.cat").alias("cat"), F.col("_last.msg").alias("msg"),
    )


def missing_alerts(true_alerts: DataFrame, logged_alerts: DataFrame) -> DataFrame:
    """Alerts that a log lacks for its open alerts to be those of ``true_alerts``.

    Both inputs are alert rows.  An alert is open if the last raise or clear of its series,
    rule and threshold is a raise.  Open alerts that only the true ones have are raised, at
    the time of their sample; those that only the log has are cleared, at the current time.
    The log's alerts of user rules are left alone.

    Returns alert rows without ``seq``, which the log gives them, and with ``threshold_type``.
    Both sides meet in one aggregate, where nulls are equal.
    """
    group = ["rule", "stream_id", "monitor_id", "task_id", "threshold"]

    def still_open(rows: DataFrame, side: int) -> DataFrame:
        last = rows.where(F.col("level").isin(RAISE_LEVEL, CLEAR_LEVEL)).groupBy(*group).agg(F.max_by(F.struct("level", "ts"), "seq").alias("last"))
        return last.where(F.col("last.level") == RAISE_LEVEL).select(*group, "last.ts", F.lit(side).alias("side"))

    logged = logged_alerts.where(F.col("cat") == DEFAULT_CATEGORY).withColumn("rule", rule_from_message(F.col("msg"))).where("rule IS NOT NULL")
    both = still_open(true_alerts, 1).unionByName(still_open(logged, -1))
    differing = both.groupBy(*group).agg(F.sum("side").alias("side"), F.max("ts").alias("raised_at")).where("side != 0")

    defaults = F.create_map(*[F.lit(x) for name, (t, _) in BUILTIN_DEFAULTS.items() for x in (name, t)])
    whole = F.create_map(*[F.lit(x) for name, (_, kind) in BUILTIN_DEFAULTS.items() for x in (name, kind == "long")])
    t = F.col("threshold")
    # Old thresholds may have had a fraction where the rule's own has none.
    kind = F.when(whole[F.col("rule")] & F.coalesce(t == t.cast("bigint"), F.lit(True)), "long").otherwise("double")
    raised, cleared = builtin_texts(F.col("rule"), threshold_text(F.coalesce(t, defaults[F.col("rule")]), F.col("threshold_type")))
    missing = F.col("side") > 0
    return differing.withColumn("threshold_type", kind).select(
        "rule", F.when(missing, F.col("raised_at")).otherwise(alert_time(None, differing.sparkSession)).alias("ts"),
        F.when(missing, RAISE_LEVEL).otherwise(CLEAR_LEVEL).alias("level"), F.lit(DEFAULT_CATEGORY).alias("cat"),
        F.when(missing, raised).otherwise(cleared).alias("msg"), "stream_id", "monitor_id", "task_id", "threshold", "threshold_type")
