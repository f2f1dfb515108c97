"""Cutting hot series into blocks must not change any result."""

from pyspark.sql import functions as F

from flipwatch.operators.layout import SkewPolicy
from flipwatch.plans import batch
from flipwatch.sources.tables import read_probe_samples

SPLIT = SkewPolicy(max_series_rows=20, block_rows=16)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_alerts_equal_with_hot_series_cut(spark, sf001):
    s = read_probe_samples(spark, sf001)
    assert same(batch.alert_table(s).drop("ts"), batch.alert_table(s, skew=SPLIT).drop("ts"))


def test_windows_equal_with_hot_series_cut(spark, sf001):
    s = read_probe_samples(spark, sf001)
    assert same(batch.sliding_last_n(s), batch.sliding_last_n(s, skew=SPLIT))
    assert same(batch.moving_average(s), batch.moving_average(s, skew=SPLIT))


def test_episodes_equal_with_hot_series_cut(spark, sf001):
    s = read_probe_samples(spark, sf001)
    assert same(batch.alert_episodes(s), batch.alert_episodes(s, skew=SPLIT))


def test_one_exchange_for_all_rules(spark, sf001):
    s = read_probe_samples(spark, sf001)
    plan = batch.alert_table(s)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_alerts_after_cutoff_equal_full_alerts(spark, sf001):
    s = read_probe_samples(spark, sf001)
    cutoff = s.select(F.percentile_approx("seq", 0.5)).first()[0]
    full = batch.alert_table(s).filter(F.col("seq") > cutoff).drop("ts")
    assert same(full, batch.alerts_after(s, cutoff).drop("ts"))
