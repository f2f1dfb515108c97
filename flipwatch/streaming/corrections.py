"""Alerts in the order in which samples were measured, corrected when some arrive late.

Alerts are published with the micro-batch that brings their sample.  A late sample takes its
place among the earlier ones, so it can change verdicts that are known already.  From the
earliest new sample of each series on, verdicts are worked out again over the stored
samples.  The log then gets the alerts that are new and a withdrawal of each that no longer
holds; nothing in it is ever rewritten.

A series' samples since the earliest new one are in one task: those of a micro-batch where
nothing is late, and more the later a sample comes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flipwatch.operators.detect import alerts, evaluate, sample_clock
from flipwatch.operators.layout import SkewPolicy
from flipwatch.rules import Rule
from flipwatch.schema import ALERT_COLUMNS, ALERT_SCHEMA, SERIES_KEYS
from flipwatch.streaming.merged_table import MergedTable

KEYS = list(SERIES_KEYS)
LOG_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ALERT_SCHEMA) + (
    ", place struct<measured: long, seq: long>, batch long, stands boolean")


def measured_place() -> Column:
    """A sample's place in its series: payload time in milliseconds, then ``seq``.

    Where the payload time is null or 0, the time at which the broker got the message stands for it.
    """
    measured = F.coalesce(F.nullif(F.col("timestamp"), F.lit(0)), F.floor(F.unix_micros("append_ts") / 1000))
    return F.struct(measured.cast("long").alias("measured"), F.col("seq").cast("long").alias("seq"))


def last_word(changes: DataFrame) -> DataFrame:
    """The latest change of every alert; a micro-batch may withdraw one and publish another in its place."""
    latest = F.max_by(F.struct(*changes.columns), F.struct("batch", "stands"))
    return changes.groupBy("rule", "seq").agg(latest.alias("last")).select("last.*")


class CorrectedAlerts:
    """The samples seen so far and the log of alerts and withdrawals, in two tables under ``path``."""

    def __init__(self, path: str, rules: Sequence[Rule]):
        self.rules = list(rules)
        self.inputs = list(dict.fromkeys(["seq", *KEYS, "timestamp", *[s for r in self.rules for s in r.sources]]))
        self.log = MergedTable(f"{path}/log", LOG_SCHEMA, last_word)
        self.path = path

    def samples(self, new: DataFrame) -> MergedTable:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema)
        return MergedTable(f"{self.path}/samples", schema, lambda rows: rows.dropDuplicates(["seq"]))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the decoded samples of a micro-batch.  Doing it again changes nothing."""
        spark = batch.sparkSession
        new = batch.select(*self.inputs, measured_place().alias("place"))
        table = self.samples(new)
        table.add(new, batch_id)
        # Read back, so that nothing is decoded twice.
        known = table.changes(spark)
        added = spark.read.schema(known.schema).parquet(f"{self.path}/samples/{batch_id:012d}-a-*")
        since = added.groupBy(*[F.col(k).alias(f"_of_{k}") for k in KEYS]).agg(F.min("place").alias("since"))

        def from_then_on(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
            """``rows`` of the series that have new samples, with the place of the first."""
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{of}")) for k, of in zip(keys, KEYS)])
            return rows.join(since, same).drop(*[f"_of_{k}" for k in KEYS])

        # All samples from the first new one on share rank 1, and those before it follow backwards.
        backwards = Window.partitionBy(*KEYS).orderBy(F.when(F.col("place") < F.col("since"), F.col("place")).desc_nulls_first())
        ranked = from_then_on(known, KEYS).withColumn("back", F.dense_rank().over(backwards))
        affected = ranked.where(F.col("back") <= 1 + max(r.window for r in self.rules)).drop("back")
        affected = affected.dropDuplicates([*KEYS, "seq"]).withColumnRenamed("seq", "sample_seq")
        ev = evaluate(affected, self.rules, order="place", carry=["timestamp", "sample_seq", "since"], skew=SkewPolicy(enabled=False))
        now = alerts(ev, sample_clock(), extra=["sample_seq", "since"]).withColumnRenamed("seq", "place").where("place >= since")
        now = now.withColumnRenamed("sample_seq", "seq").select(*ALERT_COLUMNS, "place")
        standing = from_then_on(self.log.read(spark).where("stands"), ["stream_id", "task_id", "monitor_id"]).where("place >= since")
        standing = standing.select(*ALERT_COLUMNS, "place")

        # An alert on both sides goes on standing; one on a single side is new or withdrawn.
        sides = now.withColumn("stands", F.lit(True)).union(standing.withColumn("stands", F.lit(False)))
        alert = F.struct(*ALERT_COLUMNS, "place", F.lit(batch_id).cast("long").alias("batch"), "stands")
        changed = sides.groupBy("rule", "seq", "level").agg(
            F.min("stands").eqNullSafe(F.max("stands")).alias("one_side"), F.first(alert).alias("alert"))
        self.log.append(changed.where("one_side").select("alert.*"), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The alerts that stand now."""
        return self.log.read(spark).where("stands").select(*ALERT_COLUMNS)
