"""Streaming jobs against the batch rules on the same messages, and against plain loops."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flipwatch.plans import batch, jobs
from flipwatch.plans.settings import configured_rules, custom_rules, rules_for_run
from flipwatch.rules import as_coded_pack, builtin_rule, dmax_sustained_rule, standard_pack
from flipwatch.schema import MESSAGE_SCHEMA
from flipwatch.sources import alert_codec, probes, tables
from flipwatch.streaming import jobs as stream_jobs
from flipwatch.streaming import service
from flipwatch.streaming.merged_table import MergedTable
from flipwatch.streaming.replay import cuts, replay

ALERT = ["rule", "seq", "level", "cat", "msg", "stream_id", "monitor_id", "task_id", "threshold"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def decoded(spark, small):
    return probes.decode_probes(tables.read_probe_messages(spark, small)).persist()


def rows(df, columns=ALERT):
    return sorted(map(tuple, df.select(columns).collect()), key=repr)


@pytest.mark.parametrize("job, rules", [
    (stream_jobs.probe_alerting_stream, lambda s: standard_pack()),
    (stream_jobs.probe_alerting_stream_as_coded, lambda s: as_coded_pack()),
    (stream_jobs.stream_custom_rule, custom_rules),
    (stream_jobs.stream_custom_predicate, lambda s: [dmax_sustained_rule()]),
    (stream_jobs.stream_threshold_overrides, lambda s: rules_for_run(s, "strict")),
])
def test_streams_give_the_alerts_of_stored_tables(spark, small, decoded, job, rules):
    want = rows(batch.alert_table(decoded, rules(tables.read_rule_settings(spark, small))))
    assert want and rows(job(spark, small)) == want


def test_sink_holds_the_encoded_alerts(spark, small, decoded):
    want = alert_codec.encode_alerts(batch.alert_table(decoded, with_type=True))
    assert rows(stream_jobs.stream_alert_sink(spark, small), ["msg_key", "value"]) == rows(want, ["msg_key", "value"])


def test_ingest_and_decode_keep_every_message_once(spark, small, decoded):
    stored = tables.read_probe_messages(spark, small).select("seq", "record_key", "value").distinct()
    assert rows(stream_jobs.stream_probe_ingest(spark, small), stored.columns) == rows(stored, stored.columns)
    assert rows(stream_jobs.stream_decode_to_table(spark, small), ["seq", "es", "davg"]) == rows(decoded, ["seq", "es", "davg"])


def test_decoding_to_tables_reads_each_message_once(spark, small, monkeypatch):
    read, run = [], service.run

    def counted(query):
        run(query)
        read.extend(p.numInputRows for p in query.recentProgress)

    monkeypatch.setattr(service, "run", counted)
    stream_jobs.stream_decode_to_table(spark, small)
    assert sum(read) == tables.read_probe_messages(spark, small).count()


def test_decoded_tables_hold_each_message_once(spark, tmp_path):
    # Made-up messages, some of them broken.  Number 5 comes in a good and in a broken form, and both are kept.
    first = [(1, "k", '{"es": 1}', 0), (1, "k", '{"es": 1}', 0), (1, "k", '{"es": 1}', 1), (2, None, '{"es": 2}', 0), (3, "k", None, 0), (3, "k", None, 0),
             (4, None, "", 0), (5, "k", '{"es": 5}', 0), (5, "k", "oops", 0), (5, "k", "oops", 0)]
    again = [(3, "k", None, 0), (4, "k", '{"es": 4}', 0), (5, "k", '{"es": 5}', 0), (6, "k", "[1]", 0), (7, "k", "{}", None)]
    for messages in (first, again, [(8, "k", '{"es": 8}', 0)]):
        landed = spark.createDataFrame(messages, "seq long, record_key string, value string, topic_partition int").withColumn("append_ts", F.timestamp_seconds("seq"))
        landed.select(MESSAGE_SCHEMA.names).write.mode("append").parquet(str(tmp_path / "landing"))
        stream = service.topic_stream(spark, str(tmp_path / "landing"), files_per_trigger=None)
        service.run(service.start_decoded(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    typed, rejects = (spark.read.parquet(str(tmp_path / "out" / name)) for name in ("typed", "quarantine"))
    assert rows(typed, ["topic_partition", "seq", "record_key", "es"]) == rows(spark.createDataFrame(
        [(0, 1, "k", 1), (1, 1, "k", 1), (0, 2, None, 2), (0, 5, "k", 5), (0, 4, "k", 4), (None, 7, "k", 0), (0, 8, "k", 8)], "a int, b long, c string, d long"), ["a", "b", "c", "d"])
    assert rows(rejects, ["seq", "record_key", "value"]) == [(3, "k", None), (4, None, ""), (5, "k", "oops"), (6, "k", "[1]")]


def test_a_threshold_goes_on_where_it_was_last_in_force(spark, small, decoded):
    first, second = cuts(tables.read_probe_messages(spark, small), (1 / 3, 2 / 3))
    others = [r for r in standard_pack() if r.name != "sla"]
    between = F.col("seq").between(first + 1, second)
    want = (
        batch.alert_table(decoded, others)
        .union(batch.alert_table(decoded.where(~between), [builtin_rule("sla")]))
        .union(batch.alert_table(decoded.where(between), [builtin_rule("sla", 70.0)])))
    assert rows(stream_jobs.stream_threshold_return(spark, small)) == rows(want)
    half = cuts(tables.read_probe_messages(spark, small), (1 / 2,))[0]
    want = (
        batch.alert_table(decoded, others)
        .union(batch.alert_table(decoded.where(F.col("seq") <= half), [builtin_rule("sla")]))
        .union(batch.alert_table(decoded.where(F.col("seq") > half), [builtin_rule("sla", 70.0)])))
    assert rows(stream_jobs.stream_threshold_change(spark, small)) == rows(want)


def test_service_follows_series_across_partitions(spark, small):
    records = tables.read_probe_records(spark, small)
    good = probes.split_decoded(
        probes.classify(records, service.ARRIVAL[:2]).dropDuplicates(["topic_partition", "seq"]), service.ARRIVAL[:2])[0]
    placed = good.withColumn("place", F.row_number().over(Window.orderBy(*service.ARRIVAL)).cast("long")).persist()
    places = placed.select(F.col("place").alias("seq"), "topic_partition", F.col("seq").alias("topic_offset"))
    configured = configured_rules(tables.read_rule_settings(spark, small), ["default", "custom"])
    want = batch.alert_table(placed.drop("seq").withColumnRenamed("place", "seq"), [c.rule for c in configured]).join(places, "seq")
    columns = ["topic_partition", "topic_offset", *[c for c in ALERT if c != "seq"]]
    got = stream_jobs.live_alert_service(spark, small)
    assert rows(want, columns) and rows(got, columns) == rows(want, columns)
    topics = {(c.setting_id, c.topic, c.rule.name) for c in configured}
    assert {tuple(r) for r in got.select("setting_id", "topic", "rule").distinct().collect()} <= topics


def test_small_micro_batches_change_nothing(spark, small, decoded):
    seen = []

    def sinks(stream, run):
        alerts = service.alert_stream(stream, standard_pack()).select("msg_key", "value", "rule", "seq")
        count = stream.writeStream.foreachBatch(lambda b, _: seen.append(b.count())).trigger(availableNow=True)
        return {"alerts": lambda path, checkpoint: [service.start(alerts, path, checkpoint)],
                "sizes": lambda path, checkpoint: [count.option("checkpointLocation", checkpoint).start()]}

    messages = tables.read_probe_messages(spark, small)
    limit = messages.count() // 6
    root = replay(messages, "small-batches", sinks, (), batch_rows=limit)
    got = alert_codec.decode_alerts(spark.read.parquet(f"{root}/alerts"), keep=("rule",))
    assert rows(got) == rows(batch.alert_table(decoded))
    assert len(seen) >= 6 and max(seen) <= 1.05 * limit


def test_open_alerts_match_a_plain_loop(spark, small):
    opened = {}
    log = alert_codec.decode_alerts(tables.read_alert_messages(spark, small)).withColumn(
        "rule", stream_jobs.rule_from_message(F.col("msg"))).where("level IN (1, 4)").orderBy("seq")
    for r in log.collect():
        group = tuple(r[c] for c in stream_jobs.ALERT_GROUP)
        if r.level == 1:
            opened.pop(group, None)
        else:
            opened.setdefault(group, (r.seq, r.ts))
    want = sorted(((seq, *group, ts) for group, (seq, ts) in opened.items()), key=repr)
    got = stream_jobs.stream_open_alerts(spark, small)
    assert want and rows(got, got.columns) == want


def test_merged_table_survives_repeats_and_crashes(spark, tmp_path):
    schema = "record_key string, task_id long, monitor_id long, rule string, exceeded boolean, seq long"
    table = MergedTable(str(tmp_path / "state"), schema, stream_jobs.latest_state, whole_every=2)
    assert table.read(spark).count() == 0
    for batch_id in (0, 1, 1, 2):
        changed = [("a", 1, None, "sla", batch_id % 2 == 0, batch_id), (f"b{batch_id}", 1, 1, "sla", True, batch_id)]
        table.add(spark.createDataFrame(changed, schema), batch_id)
    crashed = tmp_path / "state" / "000000000003-a-crashed"
    spark.createDataFrame([("a", 1, None, "sla", False, 9)], schema).write.parquet(str(crashed))
    (crashed / "_SUCCESS").unlink()
    got = {(r.record_key, r.exceeded, r.seq) for r in table.read(spark).collect()}
    assert got == {("a", True, 2), ("b0", True, 0), ("b1", True, 1), ("b2", True, 2)}


def test_strict_decoding_returns_all_or_nothing(spark):
    # Made-up messages, one of them broken.
    schema = "seq long, record_key string, value string"
    good = [(i, "k", '{"es": 1}') for i in range(50)]
    assert probes.decode_probes_strict(spark.createDataFrame(good, schema)).count() == 50
    broken = probes.decode_probes_strict(spark.createDataFrame([*good, (77, "k", "oops")], schema))
    for action in (lambda: broken.take(5), broken.collect):
        with pytest.raises(Exception, match="seq 77"):
            action()


def test_rejects_are_written(spark, small):
    stored = probes.decode_rejects(tables.read_probe_messages(spark, small))
    written = jobs.decode_rejects(spark, small)
    assert written.inputFiles() and rows(written, ["seq", "value"]) == rows(stored, ["seq", "value"])


def test_kafka_needs_host_and_port(spark):
    with pytest.raises(ValueError):
        service.kafka_topic_stream(spark, "broker", "probes")
    with pytest.raises(ValueError):
        service.kafka_alert_writer(spark.range(1), "broker", "/none", "alerts")
