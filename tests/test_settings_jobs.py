"""Settings-driven jobs against simple per-series Python folds."""

import math

import pandas as pd
from pyspark.sql import functions as F

from flipwatch.plans import batch, jobs
from flipwatch.plans.settings import custom_rules, rules_for_run, runs_with_builtin_rules
from flipwatch.sources.tables import read_probe_samples, read_rule_settings


def brute_alerts(pdf: pd.DataFrame, metric, cmp, threshold, n, k):
    """Alerts of one k-of-n rule by walking each series sample by sample."""
    out = []
    pdf = pdf.sort_values("seq")
    for _, g in pdf.groupby(["record_key", "task_id", "monitor_id"], dropna=False):
        flags, prev = [], False
        for _, row in g.iterrows():
            x = row[metric]
            ok = x is not None and not (isinstance(x, float) and math.isnan(x))
            hit = ok and (x >= threshold if cmp == ">=" else x <= threshold)
            flags.append(1 if hit else 0)
            verdict = sum(flags[-n:]) >= k
            if verdict != prev:
                out.append((int(row["seq"]), 4 if verdict else 1))
            prev = verdict
    return sorted(out)


def test_custom_rules_match_brute_force(spark, sf001):
    samples = read_probe_samples(spark, sf001)
    rules = custom_rules(read_rule_settings(spark, sf001))
    assert rules
    got = jobs.custom_rule(spark, sf001).toPandas()
    pdf = samples.toPandas()
    for r in rules:
        want = brute_alerts(pdf, r.metric, r.comparison, r.threshold, r.n, r.k)
        mine = sorted((int(s), int(lv)) for s, lv in got[got.rule == r.name][["seq", "level"]].itertuples(index=False))
        assert mine == want, r.name
        msgs = set(got[got.rule == r.name].msg)
        assert msgs <= {r.messages.raise_text, r.messages.clear_text}


def test_alerts_per_run_equals_separate_runs(spark, sf001):
    samples = read_probe_samples(spark, sf001)
    settings = read_rule_settings(spark, sf001)
    got = {(r["run_name"], r["rule"]): (r["raises"], r["clears"])
           for r in jobs.alerts_per_run(spark, sf001).collect()}
    runs = runs_with_builtin_rules(settings)
    assert len(got) == 9 * len(runs)
    for run in runs:
        rows = batch.alert_table(samples, rules_for_run(settings, run))
        counts = {(r["rule"], r["level"]): r["count"] for r in rows.groupBy("rule", "level").count().collect()}
        for rule in ("sla", "davg", "rate", "davg_far", "loss_far", "miso_far", "davg_near", "loss_near",
                     "miso_near"):
            assert got[(run, rule)] == (counts.get((rule, 4), 0), counts.get((rule, 1), 0)), (run, rule)


def test_threshold_overrides_use_run_thresholds(spark, sf001):
    out = jobs.threshold_overrides(spark, sf001)
    msgs = {r["rule"]: (r["msg"], r["threshold"]) for r in out.filter(F.col("level") == 4).collect()}
    assert msgs["sla"] == ("SLA is below 90%!", 90.0)
    assert msgs["davg_near"] == ("Average delay at the near end has exceeded 120.5!", 120.5)
    assert msgs["davg"] == ("Average delay has exceeded 100.0 ms!", 100.0)
