"""Readers for stored tables.  Every reader takes the folder holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwatch.schema import MESSAGE_SCHEMA, SAMPLE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to a fixed schema, so stored tables never drift."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_probe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed probe history: ``seq``, ``record_key`` and the 30 payload fields."""
    return conform(read_table(spark, data_dir, "probe_samples"), SAMPLE_SCHEMA)


def read_probe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw probe topic records: ``seq``, ``record_key``, ``value`` and broker columns."""
    return conform(read_table(spark, data_dir, "probe_messages"), MESSAGE_SCHEMA)


def read_probe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of a partitioned probe topic; ``seq`` is the offset within ``topic_partition``."""
    return conform(read_table(spark, data_dir, "probe_records").withColumnRenamed("topic_offset", "seq"), MESSAGE_SCHEMA)


def read_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_messages").select(
        F.col("seq").cast("long"), F.col("msg_key").cast("string"), F.col("value").cast("string"),
        F.col("append_ts"),
    )


def read_rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_settings")


def spread_if_coarse(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A small table stored as a single row group scans in one task; CPU-heavy
    work such as JSON decoding then runs on one core.  Large inputs scan in
    many partitions already and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
