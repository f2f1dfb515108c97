"""The alerting service on streams: sources, decoding, rules and sinks.

Sources: a Kafka topic (``record_key`` from the message key, ``seq`` from the
offset) or a folder of landed topic files.  Decoding is the same stateless
plan as on tables; tables of messages hold each one once.  Rules run in one keyed stateful operator; alert
rows and JSON messages are built in the JVM.  Every sink is a checkpointed
streaming query, so a restart resumes windows and open alerts without
repeating or losing alerts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flipwatch.operators.detect import alerts, sample_clock
from flipwatch.plans.settings import ConfiguredRule
from flipwatch.rules import Rule
from flipwatch.schema import ALERT_COLUMNS, MESSAGE_SCHEMA
from flipwatch.session import configure
from flipwatch.sources import alert_codec, probes
from flipwatch.streaming.corrections import CorrectedAlerts
from flipwatch.streaming.merged_table import MergedTable
from flipwatch.streaming.stateful import evaluate_stream

# Messages taken per micro-batch from Kafka; a task may have to hold all of them.
DEFAULT_OFFSETS_PER_TRIGGER = 2_000_000
# What tells messages apart: an offset is unique only within its partition.
MESSAGE_ID = ("topic_partition", "seq")
# The order in which messages of several partitions arrived.
ARRIVAL = ("append_ts", "topic_partition", "seq")
# What decoded messages keep of their records, besides key and ``seq``.
CARRIED = ("topic_partition", "append_ts")


def file_stream(spark: SparkSession, path: str, schema: StructType, *, files_per_trigger: int | None = 1) -> DataFrame:
    """Topic records landed as Parquet files; None takes all new files at once."""
    configure(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, path: str, *, files_per_trigger: int | None = 1) -> DataFrame:
    """Probe topic records landed as Parquet files, with the fixed record schema."""
    return file_stream(spark, path, MESSAGE_SCHEMA, files_per_trigger=files_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       max_offsets_per_trigger: int = DEFAULT_OFFSETS_PER_TRIGGER, **options: str) -> DataFrame:
    """Probe topic records read from Kafka (needs the Kafka connector on the classpath).

    ``bootstrap_servers`` must be ``host:port``.  The offset serves as
    ``seq``; use the order ``ARRIVAL`` where series change partition.
    """
    if ":" not in bootstrap_servers:
        raise ValueError("bootstrap_servers must be host:port")
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").cast("long").alias("seq"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("timestamp").alias("append_ts"),
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there; any other trouble with the store is an error."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def append_new(batch: DataFrame, path: str, *, ids: Sequence[str] = MESSAGE_ID,
               split: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None) -> None:
    """Append the messages of a micro-batch that a table does not hold yet.

    A message is known by its ``ids``: topic partition and ``seq``.  Only the part of the table
    within the batch's ``seq`` range is read, and a repeated batch appends nothing.
    ``split`` deals the messages out to several tables in folders under ``path``, by name.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(list(ids)).persist()  # read several times, decoded once
    try:
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        if low is None:
            return
        parts = {path: rows} if split is None else {f"{path}/{name}": part for name, part in split(rows).items()}
        for table, new in parts.items():
            if table_exists(spark, table):
                known = spark.read.schema(new.schema).parquet(table).where(F.col("seq").between(low, high))
                new = new.join(known.select(*ids).distinct(), list(ids), "left_anti")
            new.write.mode("append").parquet(table)
    finally:
        rows.unpersist()


def start_table(df: DataFrame, path: str, checkpoint: str, *, available_now: bool = True, ids: Sequence[str] = MESSAGE_ID,
                split: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None) -> StreamingQuery:
    """Land a stream of messages in a table that holds each message once, or in several (see :func:`append_new`)."""
    writer = df.writeStream.foreachBatch(lambda batch, _id: append_new(batch, path, ids=ids, split=split))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def decoded(messages: DataFrame, *, carry: Sequence[str] = CARRIED, classified: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed samples, rejected messages) of a message stream, copies not yet dropped.

    Messages that are ``classified`` already are only split.
    """
    return probes.split_decoded(messages if classified else probes.classify(messages, carry), carry)


def start_decoded(messages: DataFrame, path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Land typed samples in ``path/typed`` and rejected messages in ``path/quarantine``, each message once.

    One query fills both tables, so that every message is read and decoded once.  Both have the
    column ``rejected``: micro-batches are laid out by it, so that no row moves to find known ones.
    """
    kept = [*CARRIED, "rejected"]

    def split(rows: DataFrame) -> dict[str, DataFrame]:
        return dict(zip(("typed", "quarantine"), decoded(rows, carry=kept, classified=True)))

    rows = probes.classify(messages, CARRIED).withColumn("rejected", F.col("reason").isNotNull())
    return start_table(rows, path, checkpoint, available_now=available_now, ids=[*MESSAGE_ID, "rejected"], split=split)


def alert_stream(messages: DataFrame, rules: Sequence[Rule], clock: Column | None = None, *,
                 order: Sequence[str] = ("seq",)) -> DataFrame:
    """Alert rows plus their wire form (``msg_key``, ``value``) from a message stream.

    Rejected messages take no window slot.  ``clock`` defaults to the
    sample's payload time; pass ``F.current_timestamp()`` for wall-clock alerts.
    ``topic_partition`` and ``rule_no``, the rule's place in ``rules``, come last.
    """
    ev = evaluate_stream(decoded(messages)[0], rules, order=order, flips_only=True)
    rows = alerts(ev, sample_clock() if clock is None else clock, extra=["topic_partition"])
    return rows.select(
        *ALERT_COLUMNS,
        F.col("stream_id").alias("msg_key"),
        alert_codec.alert_value(F.col("threshold_type")).alias("value"),
        "topic_partition", "rule_no",
    )


def routed_alerts(messages: DataFrame, configured: Sequence[ConfiguredRule], *, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Alert messages with the ``topic`` that each rule's settings name.

    Columns: ``topic``, ``msg_key``, ``value``, and for tracing ``setting_id``, ``rule``,
    ``topic_partition`` and ``seq`` of the message that flipped the verdict.
    """
    rows = alert_stream(messages, [c.rule for c in configured], order=order)

    def setting(values: list) -> Column:
        return F.array(*map(F.lit, values))[F.col("rule_no")]

    return rows.select(
        setting([c.topic for c in configured]).alias("topic"), "msg_key", "value",
        setting([c.setting_id for c in configured]).cast("long").alias("setting_id"), "rule", "topic_partition", "seq")


def verdict_stream(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per decoded message: series key, ``seq`` and ``v_<rule>`` per rule."""
    ev = evaluate_stream(decoded(messages)[0], rules)
    return ev.frame.select(
        "seq", "record_key", "task_id", "monitor_id",
        *[F.col(ev.verdict(i)).alias(f"v_{r.name}") for i, r in enumerate(rules)],
    )


def state_updates(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per decoded message and rule: the series' verdict after it (for state tables)."""
    ev = evaluate_stream(decoded(messages)[0], rules)
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(ev.verdict(i)).alias("exceeded"))
        for i, r in enumerate(rules)
    ])
    return ev.frame.select("record_key", "task_id", "monitor_id", "seq", F.inline(per_rule))


def start(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet", available_now: bool = True,
          partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a file sink with its own checkpoint."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def start_merged(changes: DataFrame, table: MergedTable, checkpoint: str) -> StreamingQuery:
    """Bring a merged table up to date after every micro-batch of changes."""
    return (
        changes.writeStream.foreachBatch(table.add)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def start_corrected(messages: DataFrame, log: CorrectedAlerts, checkpoint: str) -> StreamingQuery:
    """Publish alerts in the order of measurement and correct them when samples arrive late."""
    return (
        decoded(messages)[0].writeStream.foreachBatch(log.update)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def start_service(messages: DataFrame, configured: Sequence[ConfiguredRule], out: str, *,
                  order: Sequence[str] = ARRIVAL, available_now: bool = False) -> list[StreamingQuery]:
    """The alerting service from topic to alerts, over files.

    Appends each rule's alerts as JSON lines to ``out/alerts/topic=<its topic>`` and
    rejected messages to ``out/quarantine``.  Started again with the same ``out``, it
    resumes windows, open alerts and progress.  With ``available_now`` the queries stop
    once they have read all that is there.
    """
    alerts_out = start(routed_alerts(messages, configured, order=order), f"{out}/alerts", f"{out}/_checkpoints/alerts",
                       fmt="json", partition_by=["topic"], available_now=available_now)
    rejects = start_table(decoded(messages)[1], f"{out}/quarantine", f"{out}/_checkpoints/quarantine", available_now=available_now)
    return [alerts_out, rejects]


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def kafka_alert_writer(alert_rows: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None) -> StreamingQuery:
    """Publish alert messages to Kafka, keyed by stream name.

    All go to ``topic`` if it is given, else each to the one in its ``topic`` column.
    """
    if ":" not in bootstrap_servers:
        raise ValueError("bootstrap_servers must be host:port")
    to = F.col("topic") if topic is None else F.lit(topic)
    return (
        alert_rows.select(to.alias("topic"), F.col("msg_key").alias("key"), "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
