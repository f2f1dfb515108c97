"""Named streaming jobs over a folder of stored tables.

Each job replays a stored topic through streaming queries in a few runs on the same
checkpoints, and returns what its sink holds at the end.  All files go to a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flipwatch.plans.logs import rule_from_message
from flipwatch.plans.settings import configured_rules, custom_rules, rules_for_run
from flipwatch.rules import Rule, as_coded_pack, dmax_sustained_rule, standard_pack
from flipwatch.schema import ALERT_COLUMNS, CLEAR_LEVEL, RAISE_LEVEL
from flipwatch.sources.alert_codec import decode_alerts
from flipwatch.sources.probes import PAYLOAD_NAMES
from flipwatch.sources.tables import read_alert_messages, read_probe_messages, read_probe_records, read_rule_settings
from flipwatch.streaming import service
from flipwatch.streaming.corrections import CorrectedAlerts
from flipwatch.streaming.merged_table import MergedTable
from flipwatch.streaming.replay import Sink, replay
from flipwatch.streaming.silence import silence_alerts


def _files(df: DataFrame, fmt: str = "parquet") -> Sink:
    return lambda path, checkpoint: [service.start(df, path, checkpoint, fmt=fmt)]


def _messages(df: DataFrame) -> Sink:
    """A table that holds each message once."""
    return lambda path, checkpoint: [service.start_table(df, path, checkpoint)]


def _merged(changes: DataFrame, schema: str, merge: Callable[[DataFrame], DataFrame]) -> Sink:
    """A table that is up to date after every micro-batch."""
    return lambda path, checkpoint: [service.start_merged(changes, MergedTable(path, schema, merge), checkpoint)]


def _alerts_job(spark: SparkSession, data_dir: str, purpose: str, rules_for: Callable[[int], Sequence[Rule]], *,
                quarantine: bool = False, fractions: Sequence[float] = (1 / 3, 2 / 3)) -> DataFrame:
    """Publish alerts as JSON messages and return them decoded from the sink."""
    def sinks(stream: DataFrame, run: int) -> dict[str, Sink]:
        out = {"alerts": _files(service.alert_stream(stream, rules_for(run)).select("msg_key", "value", "rule", "seq"), "json")}
        if quarantine:
            out["quarantine"] = _messages(service.decoded(stream)[1])
        return out

    root = replay(read_probe_messages(spark, data_dir), purpose, sinks, fractions)
    published = spark.read.schema("msg_key string, value string, rule string, seq long").json(f"{root}/alerts")
    return decode_alerts(published, keep=("rule",)).select(*ALERT_COLUMNS)


def stream_probe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as a stream with a fixed schema; each seq once."""
    def sinks(stream, run):
        return {"ingested": _messages(stream.select("topic_partition", "seq", "record_key", "value"))}

    root = replay(read_probe_messages(spark, data_dir), "ingest", sinks)
    return spark.read.parquet(f"{root}/ingested").select("seq", "record_key", "value")


def stream_decode_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land decoded probes in a typed table and undecodable ones in a quarantine table."""
    def sinks(stream, run):
        return {"decoded": lambda path, checkpoint: [service.start_decoded(stream, path, checkpoint)]}

    root = replay(read_probe_messages(spark, data_dir), "decode", sinks)
    return spark.read.parquet(f"{root}/decoded/typed").select("seq", "record_key", *PAYLOAD_NAMES)


def stream_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the nine built-in rules for every arriving probe."""
    def sinks(stream, run):
        return {"verdicts": _files(service.verdict_stream(stream, standard_pack()))}

    root = replay(read_probe_messages(spark, data_dir), "verdicts", sinks)
    return spark.read.parquet(f"{root}/verdicts")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts of the nine built-in rules from the live stream."""
    return _alerts_job(spark, data_dir, "alerts", lambda run: standard_pack())


def stream_alert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert appended to the alert sink as a JSON message keyed by stream name."""
    def sinks(stream, run):
        return {"alert_topic": _files(service.alert_stream(stream, standard_pack()).select("msg_key", "value"), "json")}

    root = replay(read_probe_messages(spark, data_dir), "alert-sink", sinks)
    return spark.read.schema("msg_key string, value string").json(f"{root}/alert_topic")


def stream_custom_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A window predicate (five samples, all dmax >= 300.0) on the live stream."""
    return _alerts_job(spark, data_dir, "predicate", lambda run: [dmax_sustained_rule()])


def stream_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-defined k-of-n rules from the settings table on the live stream."""
    rules = custom_rules(read_rule_settings(spark, data_dir))
    return _alerts_job(spark, data_dir, "custom", lambda run: rules)


def stream_threshold_overrides(spark: SparkSession, data_dir: str, run_name: str = "strict") -> DataFrame:
    """The service started with thresholds from a named configuration."""
    rules = rules_for_run(read_rule_settings(spark, data_dir), run_name)
    return _alerts_job(spark, data_dir, "overrides", lambda run: rules)


def probe_alerting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service: decode, quarantine, nine rules, alert messages."""
    return _alerts_job(spark, data_dir, "service", lambda run: standard_pack(), quarantine=True)


def probe_alerting_stream_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service with the rules as the deployed service evaluates them."""
    return _alerts_job(spark, data_dir, "service", lambda run: as_coded_pack(), quarantine=True)


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three runs on one checkpoint, each over the next third of the topic."""
    return _alerts_job(spark, data_dir, "restart", lambda run: standard_pack(), fractions=(1 / 3, 2 / 3))


def stream_threshold_change(spark: SparkSession, data_dir: str, run_name: str = "restart_b") -> DataFrame:
    """Restart halfway with another configuration; changed rules start afresh."""
    changed = rules_for_run(read_rule_settings(spark, data_dir), run_name)
    return _alerts_job(spark, data_dir, "threshold-change",
                       lambda run: standard_pack() if run == 0 else changed, fractions=(1 / 2,))


def stream_threshold_return(spark: SparkSession, data_dir: str, first: str = "default", between: str = "restart_b") -> DataFrame:
    """Restart with another configuration and then with the first one again.

    Windows and open alerts of a threshold go on from where it was last in force.
    """
    settings = read_rule_settings(spark, data_dir)
    rules = [rules_for_run(settings, name) for name in (first, between, first)]
    return _alerts_job(spark, data_dir, "threshold-return", lambda run: rules[run])


STATE_KEYS = ("record_key", "task_id", "monitor_id", "rule")


def latest_state(updates: DataFrame) -> DataFrame:
    """The last verdict of every series and rule."""
    last = updates.groupBy(*STATE_KEYS).agg(F.max_by("exceeded", "seq").alias("exceeded"), F.max("seq").alias("seq"))
    return last.select(*STATE_KEYS, "exceeded", "seq")


def stream_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of the current alert state of every series and rule, upserted per micro-batch."""
    schema = "record_key string, task_id long, monitor_id long, rule string, exceeded boolean, seq long"

    def sinks(stream, run):
        updates = service.state_updates(stream, standard_pack()).select(*STATE_KEYS, "exceeded", "seq")
        return {"state": _merged(updates, schema, latest_state)}

    root = replay(read_probe_messages(spark, data_dir), "state-table", sinks)
    return MergedTable(f"{root}/state", schema, latest_state).read(spark).withColumnRenamed("seq", "last_seq")


ALERT_GROUP = ("rule", "cat", "stream_id", "monitor_id", "task_id", "threshold")


def open_state(changes: DataFrame) -> DataFrame:
    """Per group of alerts, its last clear (``cleared``) and the first raise after it (``raised``)."""
    last_clear = F.max("cleared").over(Window.partitionBy(*ALERT_GROUP))
    still = F.col("cleared").isNull() | (F.col("raised.seq") > F.col("cleared"))
    return changes.withColumn("cleared", last_clear).groupBy(*ALERT_GROUP, "cleared").agg(F.min(F.when(still, F.col("raised"))).alias("raised"))


def stream_open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live table of the alerts now open, fed from the alert topic.

    Alerts belong together if series, threshold, category and the built-in rule that their
    text names are the same.  Repeated raises open nothing new.
    """
    schema = ("rule string, cat string, stream_id string, monitor_id long, task_id long, threshold double, "
              "cleared long, raised struct<seq: long, ts: string>")

    def sinks(stream, run):
        rows = decode_alerts(stream).where(F.col("level").isin(RAISE_LEVEL, CLEAR_LEVEL)).withColumn("rule", rule_from_message(F.col("msg")))
        changes = rows.select(
            *ALERT_GROUP, F.when(F.col("level") == CLEAR_LEVEL, F.col("seq")).alias("cleared"),
            F.when(F.col("level") == RAISE_LEVEL, F.struct("seq", "ts")).alias("raised"))
        return {"open": _merged(changes, schema, open_state)}

    root = replay(read_alert_messages(spark, data_dir), "open-alerts", sinks)
    opened = MergedTable(f"{root}/open", schema, open_state).read(spark).where("raised IS NOT NULL")
    return opened.select(F.col("raised.seq").alias("raise_seq"), *ALERT_GROUP, F.col("raised.ts").alias("opened_at"))


def live_alert_service(spark: SparkSession, data_dir: str, run_names: Sequence[str] = ("default", "custom")) -> DataFrame:
    """The whole service over a partitioned topic, with each rule's alerts in its own topic.

    Messages count in the order in which they arrived, so a series may change partition.
    """
    configured = configured_rules(read_rule_settings(spark, data_dir), run_names)

    def sinks(stream, run):
        return {"service": lambda path, _: service.start_service(stream, configured, path, available_now=True)}

    root = replay(read_probe_records(spark, data_dir), "live-service", sinks, by="append_ts")
    return read_routed_alerts(spark, f"{root}/service/alerts")


def read_routed_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the alerts that the service wrote to its topics."""
    published = spark.read.schema(
        "msg_key string, value string, setting_id long, rule string, topic_partition long, seq long, topic string").json(path)
    rows = decode_alerts(published, keep=("setting_id", "rule", "topic_partition", "topic"))
    return rows.select("setting_id", "topic_partition", F.col("seq").alias("topic_offset"), "topic",
                       *[c for c in ALERT_COLUMNS if c != "seq"])


def stream_silence_alerts(spark: SparkSession, data_dir: str, gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """An alert while a series has not reported for an hour, cleared when it returns."""
    def sinks(stream, run):
        return {"silences": _files(silence_alerts(stream, gap))}

    root = replay(read_probe_records(spark, data_dir), "silence", sinks, by="append_ts")
    return spark.read.parquet(f"{root}/silences")


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in the order of measurement, published at once and corrected when samples arrive late."""
    def sinks(stream, run):
        return {"corrected": lambda path, checkpoint: [service.start_corrected(stream, CorrectedAlerts(path, standard_pack()), checkpoint)]}

    root = replay(read_probe_messages(spark, data_dir), "corrections", sinks)
    return CorrectedAlerts(f"{root}/corrected", standard_pack()).current(spark)
