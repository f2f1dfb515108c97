"""Repair of the alert log and the merged probe history, against plain loops."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flipwatch.plans import jobs
from flipwatch.plans.logs import rule_from_message
from flipwatch.rules import BUILTIN_MESSAGES
from flipwatch.schema import PROBE_FIELD_NAMES
from flipwatch.session import run_folder
from flipwatch.sources import alert_codec, probes, tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


def open_keys(rows):
    """Series, rule and threshold of alerts whose last message is a raise."""
    last = {}
    for r in sorted(rows, key=lambda r: r.seq):
        if r.level in (1, 4):
            last[r.rule, r.stream_id, r.monitor_id, r.task_id, r.threshold] = r.level
    return {k for k, level in last.items() if level == 4}


def test_repaired_log_has_the_open_alerts_of_the_probes(spark, data_dir):
    messages, log = tables.read_probe_messages(spark, data_dir), tables.read_alert_messages(spark, data_dir)
    true = open_keys(jobs.probe_alerting_batch(spark, data_dir).collect())

    def logged(alert_messages):
        rows = alert_codec.decode_alerts(alert_messages).withColumn("rule", rule_from_message(F.col("msg")))
        return open_keys(rows.where("rule IS NOT NULL AND cat = 'THRESHOLD_ALERT'").collect())

    before, out = logged(log), run_folder(spark, "test-repair")
    got = [tuple(r) for r in jobs.repair_topic(spark, messages, log, out).collect()]
    assert sorted(got, key=repr) == sorted([(4, *k) for k in true - before] + [(1, *k) for k in before - true], key=repr)
    assert {level for level, *_ in got} == {1, 4}

    end = log.agg(F.max("seq")).first()[0]
    added = spark.read.json(f"{out}/alerts").select(
        (F.monotonically_increasing_id() + end + 1).alias("seq"), F.col("key").alias("msg_key"), "value", F.current_timestamp().alias("append_ts"))
    repaired = log.unionByName(added).checkpoint()
    assert logged(repaired) == true
    assert jobs.repair_topic(spark, messages, repaired, run_folder(spark, "test-repair")).count() == 0


def test_clears_of_alerts_with_odd_thresholds_are_recognised(spark, data_dir):
    # Made up for the test: alerts of a series without probes, under thresholds that no rule has now.
    odd = [80.5, 1e-9, 12345678.25, None, -3.0]
    rows = [("sla", i, "2026-03-01T00:00Z", 4, "THRESHOLD_ALERT", "SLA", "gone", None, i, t, "double") for i, t in enumerate(odd)]
    schema = "rule string, seq long, ts string, level int, cat string, msg string, stream_id string, monitor_id long, task_id long, threshold double, threshold_type string"
    text = BUILTIN_MESSAGES["sla"].raise_text.replace("{t}", "80")
    log = alert_codec.encode_alerts(spark.createDataFrame(rows, schema).withColumn("msg", F.lit(text))).drop("rule").checkpoint()
    none = tables.read_probe_messages(spark, data_dir).limit(0)
    out = run_folder(spark, "test-repair")
    assert sorted(r.task_id for r in jobs.repair_topic(spark, none, log, out).where("level = 1").collect()) == list(range(len(odd)))
    added = spark.read.json(f"{out}/alerts").select((F.monotonically_increasing_id() + 100).alias("seq"), F.col("key").alias("msg_key"), "value")
    assert jobs.repair_topic(spark, none, log.unionByName(added, allowMissingColumns=True), run_folder(spark, "test-repair")).count() == 0


def plain(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in (row[c] for c in ("record_key", *PROBE_FIELD_NAMES)))


def test_history_holds_each_measurement_once(spark, data_dir):
    samples = tables.read_probe_samples(spark, data_dir).collect()
    topic = probes.decode_probes(tables.read_probe_messages(spark, data_dir)).collect()
    records = tables.read_probe_records(spark, data_dir)
    for (p,) in records.select("topic_partition").distinct().collect():
        topic += probes.decode_probes(records.where(F.col("topic_partition") == p)).collect()
    got = jobs.probe_history(spark, data_dir).collect()
    assert {plain(r): r.deliveries for r in got} == Counter(map(plain, [*samples, *topic]))
    assert len({plain(r) for r in got}) == len(got)
