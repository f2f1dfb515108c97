"""Named jobs over a folder of stored tables.

Every job takes a ``SparkSession`` and the folder holding the tables
(``probe_samples``, ``probe_messages``, ``alert_messages``, ``rule_settings``
as ``<name>.parquet``) and returns a DataFrame.  Jobs that write (quarantine,
alert folders) write under a fresh folder below the session's checkpoint
root and return what they wrote.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwatch.functions.selection import kth_smallest
from flipwatch.plans import batch, history
from flipwatch.plans.logs import missing_alerts, open_alerts_from_log
from flipwatch.plans.settings import custom_rules, rules_for_run, runs_with_builtin_rules
from flipwatch.rules import (
    BUILTIN_NAMES,
    as_coded_pack,
    builtin_pack,
    dmax_sustained_rule,
    standard_pack,
)
from flipwatch.schema import ALERT_COLUMNS
from flipwatch.session import configure, ensure_checkpoint_dir, run_folder
from flipwatch.sources import alert_codec, probes
from flipwatch.sources.tables import (
    read_alert_messages,
    read_probe_messages,
    read_probe_records,
    read_probe_samples,
    read_rule_settings,
    spread_if_coarse,
)

# Named configuration used by the override jobs unless another is given.
DEFAULT_OVERRIDE_RUN = "strict"


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_probe_samples(spark, data_dir)


# --- the nine built-in rules, one at a time and together ---------------------

def single_rule_alerts(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    """Raises and clears of one built-in rule at its default threshold."""
    return batch.alert_table(_samples(spark, data_dir), builtin_pack(only=(rule,)))


def alert_sla(spark, data_dir):
    """SLA (100 - es) at most 80 percent in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "sla")


def alert_davg(spark, data_dir):
    """Last six average delays, newest first, summed and divided by six, reach 150.0 ms."""
    return single_rule_alerts(spark, data_dir, "davg")


def alert_rate(spark, data_dir):
    """Data rate at or below 50.0 Mbit/s in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "rate")


def alert_davg_far(spark, data_dir):
    """Far-end average delay at least 150.0 ms in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "davg_far")


def alert_loss_far(spark, data_dir):
    """Far-end packet loss at least 20 in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "loss_far")


def alert_miso_far(spark, data_dir):
    """At least 200 misordered packets at the far end in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "miso_far")


def alert_davg_near(spark, data_dir):
    """Near-end average delay at least 150.0 ms in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "davg_near")


def alert_loss_near(spark, data_dir):
    """Near-end packet loss at least 20 in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "loss_near")


def alert_miso_near(spark, data_dir):
    """At least 200 misordered packets at the near end in 12 of the last 15 samples."""
    return single_rule_alerts(spark, data_dir, "miso_near")


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raise and clear of the nine built-in rules, in one pass over the samples."""
    return batch.alert_table(_samples(spark, data_dir), standard_pack())


def all_alerts_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine rules as the deployed service evaluates them (three test far-end loss; SLA texts inverted)."""
    return batch.alert_table(_samples(spark, data_dir), as_coded_pack())


def raise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-4 alerts of the nine built-in rules."""
    return all_alerts(spark, data_dir).filter(F.col("level") == 4)


def clear_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 alerts of the nine built-in rules."""
    return all_alerts(spark, data_dir).filter(F.col("level") == 1)


# --- per-sample building blocks ----------------------------------------------

def all_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, the verdict of each built-in rule."""
    return batch.verdict_table(_samples(spark, data_dir))


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and built-in rule: verdict and whether it flipped."""
    return batch.state_change_table(_samples(spark, data_dir))


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flips of the built-in rules routed to raise or clear."""
    return batch.route_transitions(_samples(spark, data_dir))


def sample_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, each built-in rule's own test before any window."""
    return batch.sample_breaches(_samples(spark, data_dir))


def series_key(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    """Samples keyed by series and a rule threshold."""
    return batch.series_key(_samples(spark, data_dir), threshold)


def k_of_n(spark: SparkSession, data_dir: str, k: int = 12, n: int = 15) -> DataFrame:
    """Breaching samples per window and the k-of-n verdict, with the SLA test."""
    sla = builtin_pack(only=("sla",))[0]
    return batch.k_of_n(_samples(spark, data_dir), sla.breach(), sla.sources, k, n)


def moving_average(spark: SparkSession, data_dir: str, n: int = 6, threshold: float = 150.0) -> DataFrame:
    """Fixed-divisor average of the last six delays and whether it reaches 150.0 ms."""
    return batch.moving_average(_samples(spark, data_dir), "davg", n, threshold)


def sliding_last_n(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Per sample, the seqs of its window, newest first."""
    return batch.sliding_last_n(_samples(spark, data_dir), n)


def latest_samples(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The newest fifteen samples of every series."""
    return batch.latest_samples(_samples(spark, data_dir), n)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert state of every series and built-in rule after all samples."""
    return batch.current_state(_samples(spark, data_dir))


# --- reports over alerts -------------------------------------------------------

def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per built-in rule: raises, clears and series left in alert."""
    return batch.alert_counts(all_alerts(spark, data_dir), BUILTIN_NAMES)


def alert_summary_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and rule: raises, clears, first raise, last alert, still open."""
    return batch.alert_summary_by_series(all_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raise with the clear that ends it and its length in samples."""
    return batch.alert_episodes(_samples(spark, data_dir))


def median_seq(df: DataFrame, *, distinct: bool = False) -> int:
    """The ceil(m/2)-th smallest of the m seqs (the lower median)."""
    m = (df.select("seq").distinct() if distinct else df.select("seq")).filter(F.col("seq").isNotNull()).count()
    return kth_smallest(df, "seq", max(1, math.ceil(m / 2)), distinct=distinct)


def alerts_for_new_range(spark: SparkSession, data_dir: str, cutoff_seq: int | None = None) -> DataFrame:
    """Alerts after a cutoff seq (default: the lower median seq)."""
    samples = _samples(spark, data_dir)
    cutoff = median_seq(samples) if cutoff_seq is None else cutoff_seq
    return batch.alerts_after(samples, cutoff)


# --- configuration-driven jobs -------------------------------------------------

def threshold_overrides(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_OVERRIDE_RUN) -> DataFrame:
    """The nine built-in rules with thresholds from a named configuration."""
    rules = rules_for_run(read_rule_settings(spark, data_dir), run_name)
    return batch.alert_table(_samples(spark, data_dir), rules)


def alerts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raises and clears per built-in rule under every named configuration."""
    runs = runs_with_builtin_rules(read_rule_settings(spark, data_dir))
    return batch.alerts_per_run(_samples(spark, data_dir), runs)


def custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-defined k-of-n rules from the settings table."""
    rules = custom_rules(read_rule_settings(spark, data_dir))
    return batch.alert_table(_samples(spark, data_dir), rules)


def custom_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A window predicate: the last five samples all have dmax of at least 300.0."""
    return batch.alert_table(_samples(spark, data_dir), [dmax_sustained_rule()])


def render_rule_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts of each configured built-in threshold."""
    return batch.render_rule_messages(read_rule_settings(spark, data_dir))


# --- wire formats ----------------------------------------------------------------

def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in alerts as keyed JSON messages (clock: the sample's time)."""
    rows = batch.alert_table(_samples(spark, data_dir), standard_pack(), with_type=True)
    return alert_codec.encode_alerts(rows)


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of a stored alert topic, invalid messages left out."""
    configure(spark)
    return alert_codec.decode_alerts(read_alert_messages(spark, data_dir))


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of a stored alert topic that were raised and not cleared."""
    configure(spark)
    return open_alerts_from_log(alert_codec.decode_alerts(read_alert_messages(spark, data_dir)))


def decode_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed probe rows decoded from the stored probe topic."""
    configure(spark)
    return probes.decode_probes(spread_if_coarse(read_probe_messages(spark, data_dir)))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the probe messages that cannot be decoded, with their raw value."""
    configure(spark)
    quarantine = f"{run_folder(spark, 'rejects')}/quarantine"
    probes.decode_rejects(spread_if_coarse(read_probe_messages(spark, data_dir))).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def decode_probes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed probe rows; evaluating fails on the first undecodable message."""
    configure(spark)
    return probes.decode_probes_strict(spread_if_coarse(read_probe_messages(spark, data_dir)))


# --- whole replays ------------------------------------------------------------------

def replay_topic(spark: SparkSession, messages: DataFrame, out_dir: str, *, as_coded: bool = False) -> DataFrame:
    """Replay a stored probe topic: decode, quarantine, alert, publish.

    Writes ``out_dir/quarantine`` (rejected messages, parquet) and
    ``out_dir/alerts`` (JSON lines with ``key``, ``value``, ``rule``, ``seq``:
    the alert messages keyed by stream name) and returns the alert rows
    decoded back from what was written.
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    classified = probes.classify_messages(messages).checkpoint(eager=True)
    good, bad = probes.split_decoded(classified)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rules = as_coded_pack() if as_coded else standard_pack()
    rows = batch.alert_table(good, rules, with_type=True)
    encoded = rows.select(
        F.col("stream_id").alias("key"),
        alert_codec.alert_value(F.col("threshold_type")).alias("value"),
        "rule", "seq",
    )
    encoded.write.mode("overwrite").json(f"{out_dir}/alerts")
    written = spark.read.schema("key string, value string, rule string, seq bigint").json(f"{out_dir}/alerts")
    return alert_codec.decode_alerts(written, key_column="key", keep=("rule",)).select(*ALERT_COLUMNS)


def probe_alerting_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored probe topic through decoding and the nine rules."""
    out = run_folder(spark, "replay")
    return replay_topic(spark, spread_if_coarse(read_probe_messages(spark, data_dir)), out)


def probe_alerting_batch_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same replay with the rules as the deployed service evaluates them."""
    out = run_folder(spark, "replay")
    return replay_topic(spark, spread_if_coarse(read_probe_messages(spark, data_dir)), out, as_coded=True)


def repair_topic(spark: SparkSession, messages: DataFrame, alert_messages: DataFrame, out_dir: str) -> DataFrame:
    """Bring the open alerts of an alert topic in line with the stored probe topic.

    Writes the raises and clears that the alert topic lacks to ``out_dir/alerts`` (JSON
    lines with ``key``, ``value`` and ``rule``, keyed by stream name, to be appended to the
    topic) and returns them as decoded from there.  Once they are appended, nothing is missing.
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    good = probes.decode_probes(messages).checkpoint()
    missing = missing_alerts(batch.alert_table(good, standard_pack()), alert_codec.decode_alerts(alert_messages))
    encoded = missing.select(F.col("stream_id").alias("key"), alert_codec.alert_value(F.col("threshold_type")).alias("value"), "rule")
    encoded.write.json(f"{out_dir}/alerts")
    written = spark.read.schema("key string, value string, rule string").json(f"{out_dir}/alerts")
    rows = alert_codec.decode_alerts(written.withColumn("seq", F.lit(None).cast("long")), key_column="key", keep=("rule",))
    return rows.select("level", "rule", "stream_id", "monitor_id", "task_id", "threshold")


def repair_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raises and clears that the stored alert topic lacks after an outage, also written as messages."""
    messages = spread_if_coarse(read_probe_messages(spark, data_dir))
    return repair_topic(spark, messages, read_alert_messages(spark, data_dir), run_folder(spark, "repair"))


def probe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history of the earlier extract and both probe topics, each measurement once.

    Writes the history as a table and undecodable messages of both topics to a quarantine
    next to it, and returns the history.
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    out = run_folder(spark, "history")
    place = ["topic", "topic_partition"]

    def classified(messages: DataFrame, topic: str, copies: list[str]) -> DataFrame:
        named = spread_if_coarse(messages).withColumn("topic", F.lit(topic))
        return probes.classify(named, place).dropDuplicates(copies)

    # Stored, as both the history and the quarantine read it.
    decoded = classified(read_probe_messages(spark, data_dir), "probe_messages", ["seq"]).unionByName(
        classified(read_probe_records(spark, data_dir), "probe_records", ["topic_partition", "seq"])).checkpoint()
    good, bad = probes.split_decoded(decoded, place)
    bad.write.parquet(f"{out}/quarantine")
    history.distinct_measurements(read_probe_samples(spark, data_dir), good).write.parquet(f"{out}/measurements")
    return spark.read.parquet(f"{out}/measurements")


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every raise, how long after its payload time the sample reached the topic.

    The delay is null where the payload time is unknown (null or 0) or the difference does not fit 64 bits.
    """
    configure(spark)
    messages = spread_if_coarse(read_probe_messages(spark, data_dir))
    good = probes.decode_probes(messages)
    raised = batch.alert_table(good, standard_pack()).where(F.col("level") == 4)
    times = good.select("seq", F.col("timestamp").alias("sample_ms")).join(messages.select("seq", "append_ts").dropDuplicates(["seq"]), "seq")
    known = F.when(F.col("sample_ms") != 0, F.col("sample_ms"))
    return raised.select("rule", "seq", "stream_id", "monitor_id", "task_id").join(times, "seq").select(
        "rule", "seq", "stream_id", "monitor_id", "task_id", "sample_ms", "append_ts",
        F.try_subtract(F.unix_millis("append_ts"), known).alias("delay_ms"))


def alert_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and rules that flip more than three times within sixty samples."""
    return batch.alert_flapping(_samples(spark, data_dir), k=3, window=60)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping alerts of a series merged into incidents, each with the rules it violated."""
    return batch.alert_incidents(_samples(spark, data_dir))


def account_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of samples in violation per account, day and built-in rule."""
    return batch.account_violation_report(_samples(spark, data_dir))


def silent_open_alerts(spark: SparkSession, data_dir: str, silent_hours: float = 24) -> DataFrame:
    """Open alerts of series that stopped reporting, which no sample will ever clear."""
    configure(spark)
    ensure_checkpoint_dir(spark)
    messages = read_probe_messages(spark, data_dir)
    classified = probes.classify(spread_if_coarse(messages), ["append_ts"]).dropDuplicates(["seq"])
    good = probes.split_decoded(classified, ["append_ts"])[0].checkpoint()
    end = messages.agg(F.max(F.unix_micros("append_ts"))).first()[0]
    return batch.silent_open_alerts(good, end, silent_hours)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts every possible threshold of the built-in rules would have given."""
    return history.threshold_sweep(_samples(spark, data_dir))


def shared_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults that two or more series show at the same time at one reflector."""
    return history.shared_faults(_samples(spark, data_dir), min_series=2)


def alert_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay alerts that far-end loss and then SLA alerts follow within a hundred samples."""
    return history.alert_sequences(_samples(spark, data_dir), ("davg", "loss_far", "sla"), max_samples=100)


def long_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay quantiles of every series over three days, day by day."""
    return history.long_window_quantiles(_samples(spark, data_dir), days=3)
