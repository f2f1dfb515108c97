"""Corrected alerts against the rules over samples in the order of measurement."""

import os
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from flipwatch.plans import batch
from flipwatch.rules import KOfNRule, standard_pack
from flipwatch.schema import MESSAGE_SCHEMA
from flipwatch.sources import probes, tables
from flipwatch.streaming import jobs
from flipwatch.streaming.corrections import CorrectedAlerts

ALERT = ["rule", "seq", "level", "cat", "msg", "stream_id", "monitor_id", "task_id", "threshold"]


def test_alerts_end_up_as_if_nothing_had_been_late(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    good = probes.split_decoded(probes.classify(tables.read_probe_messages(spark, folder), ["append_ts"]).dropDuplicates(["seq"]), ["append_ts"])[0]
    measured = F.when(F.coalesce("timestamp", F.lit(0)) != 0, F.col("timestamp")).otherwise(F.unix_millis("append_ts"))
    placed = good.withColumn("place", F.row_number().over(Window.orderBy(measured, "seq")).cast("long")).persist()
    want = batch.alert_table(placed.drop("seq").withColumnRenamed("place", "seq"), standard_pack()).withColumnRenamed("seq", "place")
    want = want.join(placed.select("place", "seq"), "place").select(ALERT)
    got = jobs.stream_late_corrections(spark, folder).select(ALERT)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert want.exceptAll(batch.alert_table(good).select(ALERT)).count()  # arrival order gives others


def decoded(spark, samples):
    """Typed samples of made-up messages: ``seq``, key, payload time and ``davg``; the task is null."""
    rows = [(seq, key, f'{{"timestamp": {at}, "davg": {davg}, "task_id": null}}', 0, datetime(2026, 3, 1) + timedelta(seconds=seq))
            for seq, key, at, davg in samples]
    return probes.split_decoded(probes.classify(spark.createDataFrame(rows, MESSAGE_SCHEMA), ["append_ts"]), ["append_ts"])[0]


def test_null_keys_unknown_times_and_copies(spark, tmp_path):
    log = CorrectedAlerts(str(tmp_path), [KOfNRule("high", "davg", ">=", 10.0, n=2, k=2)])

    def add(batch_id, *samples):
        log.update(decoded(spark, samples), batch_id)
        return sorted((r.seq, r.level, r.stands) for r in log.log.changes(spark).where(F.col("batch") == batch_id).collect())

    assert add(0, (1, None, 100, 20), (2, None, 300, 20), (2, None, 300, 20), (3, "", 100, 20)) == [(2, 4, True)]
    assert add(1, (2, None, 300, 20), (4, None, 200, 5)) == [(2, 4, False)]  # number 2 once more, and a late sample
    assert add(2, (5, None, 0, 20), (6, "", "null", 20)) == [(5, 4, True), (6, 4, True)]  # no payload time: the last by arrival
    assert add(3) == []
    assert sorted((r.seq, r.stream_id, r.task_id) for r in log.current(spark).collect()) == [(5, None, None), (6, "", None)]


def test_each_micro_batch_evaluates_the_rules_once(spark, tmp_path, monkeypatch):
    log, plans = CorrectedAlerts(str(tmp_path), standard_pack()), []
    append = log.log.append

    def kept(rows, batch_id):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        append(rows, batch_id)

    monkeypatch.setattr(log.log, "append", kept)
    for batch_id in range(2):
        log.update(decoded(spark, [(batch_id, "s", 100, 20)]), batch_id)
    # All samples and the log are read once, the new samples once for each of them.
    assert plans[1].count("Relation [") == 4 and plans[1].count("Generate explode") == 1


def test_late_samples_withdraw_and_replace_alerts(spark, tmp_path):
    # Made-up series: two breaches in a row raise, and a healthy sample measured between them arrives last.
    log = CorrectedAlerts(str(tmp_path), [KOfNRule("high", "davg", ">=", 10.0, n=2, k=2)])

    def add(batch_id, *samples):
        rows = [(seq, "s", f'{{"timestamp": {at}, "davg": {davg}}}', 0, datetime(2026, 3, 1) + timedelta(seconds=seq)) for seq, at, davg in samples]
        messages = probes.classify(spark.createDataFrame(rows, MESSAGE_SCHEMA), ["append_ts"])
        log.update(probes.split_decoded(messages, ["append_ts"])[0], batch_id)
        changes = log.log.changes(spark).where(F.col("batch") == batch_id)
        return sorted((r.seq, r.level, r.stands) for r in changes.collect())

    assert add(0, (1, 100, 20), (2, 300, 20)) == [(2, 4, True)]
    assert add(1, (3, 400, 20)) == []
    assert add(1, (3, 400, 20)) == []  # a repeated micro-batch
    assert add(2, (4, 200, 5)) == [(2, 4, False), (3, 4, True)]
    assert add(3, (5, 250, 20), (6, 350, 1)) == [(2, 4, True), (3, 4, False), (6, 1, True)]
    assert sorted((r.seq, r.level) for r in log.current(spark).collect()) == [(2, 4), (6, 1)]
