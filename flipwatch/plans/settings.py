"""Rules from the settings table.

Settings rows are configuration: a handful per named run.  They are read once
to build the plan; thresholds become literals in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flipwatch.rules import BUILTIN_NAMES, KOfNRule, Rule, builtin_pack, builtin_rule, custom_kofn_rule
from flipwatch.schema import PROBE_FIELD_NAMES


def _latest_per_rule(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_name", "rule").orderBy(F.col("updated_at").desc(), F.col("setting_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def builtin_overrides(settings: DataFrame, run_name: str) -> dict[str, tuple[float, str]]:
    """Thresholds of the built-in rules configured for ``run_name``."""
    rows = (
        _latest_per_rule(
            settings.filter((F.col("kind") == "builtin") & (F.col("run_name") == F.lit(run_name)))
            .filter(F.col("rule").isin(*BUILTIN_NAMES))
        ).select("rule", "threshold", "threshold_type")
    ).collect()
    return {r["rule"]: (float(r["threshold"]), r["threshold_type"]) for r in rows}


def rules_for_run(settings: DataFrame, run_name: str, *, as_coded: bool = False) -> list[Rule]:
    """The nine built-in rules with the thresholds of one named run."""
    return builtin_pack(builtin_overrides(settings, run_name), as_coded=as_coded)


def runs_with_builtin_rules(settings: DataFrame) -> dict[str, list[Rule]]:
    """Every run that configures built-in rules, with its nine rules."""
    rows = (
        _latest_per_rule(settings.filter(F.col("kind") == "builtin").filter(F.col("rule").isin(*BUILTIN_NAMES)))
        .select("run_name", "rule", "threshold", "threshold_type")
    ).collect()
    runs: dict[str, dict[str, tuple[float, str]]] = {}
    for r in rows:
        runs.setdefault(r["run_name"], {})[r["rule"]] = (float(r["threshold"]), r["threshold_type"])
    return {run: builtin_pack(over) for run, over in sorted(runs.items())}


@dataclass(frozen=True)
class ConfiguredRule:
    """A rule as one settings row gives it, with the topic for its alerts."""

    setting_id: int
    topic: str
    rule: Rule


def _custom_rule(r: Row) -> KOfNRule:
    if r["metric"] not in PROBE_FIELD_NAMES:
        raise ValueError(f"custom rule {r['rule']!r}: unknown metric {r['metric']!r}")
    return custom_kofn_rule(
        r["rule"], r["metric"], r["comparison"], r["threshold"], r["threshold_type"] or "double",
        r["points"], r["min_hits"], r["category"], r["raise_msg"], r["clear_msg"],
    )


def custom_rules(settings: DataFrame) -> list[KOfNRule]:
    """User-defined k-of-n rules (settings rows of kind ``custom``)."""
    return [_custom_rule(r) for r in settings.filter(F.col("kind") == "custom").orderBy("setting_id").collect()]


def configured_rules(settings: DataFrame, run_names: Sequence[str]) -> list[ConfiguredRule]:
    """One rule for every settings row of the named runs."""
    rows = settings.filter(F.col("run_name").isin(*run_names)).orderBy("setting_id").collect()
    return [
        ConfiguredRule(r["setting_id"], r["topic"], _custom_rule(r) if r["kind"] == "custom"
                       else builtin_rule(r["rule"], r["threshold"], r["threshold_type"]))
        for r in rows
    ]
