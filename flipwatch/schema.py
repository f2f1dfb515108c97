"""Column layouts shared by every job.

A probe record is a TWAMP (RFC 5357) measurement summary with 30 numeric
fields.  A series is identified by the message key of the probe topic plus
the payload's ``task_id`` and ``monitor_id``; the payload ``stream_id`` is
carried along but is not part of the key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 payload fields of a probe record, in payload order, with their types.
PROBE_FIELDS: tuple[tuple[str, str], ...] = (
    ("timestamp", "long"),
    ("account_id", "long"),
    ("stream_id", "long"),
    ("monitor_id", "long"),
    ("task_id", "long"),
    ("test_agent_sender_id", "long"),
    ("reflector_id", "long"),
    ("rate", "double"),
    ("dmin", "double"),
    ("davg", "double"),
    ("dmax", "double"),
    ("dv", "double"),
    ("loss_far", "long"),
    ("miso_far", "long"),
    ("dmin_far", "double"),
    ("davg_far", "double"),
    ("dmax_far", "double"),
    ("dv_far", "double"),
    ("loss_near", "long"),
    ("miso_near", "long"),
    ("dmin_near", "double"),
    ("davg_near", "double"),
    ("dmax_near", "double"),
    ("dv_near", "double"),
    ("es", "long"),
    ("es_loss", "long"),
    ("es_delay", "long"),
    ("es_dv", "long"),
    ("es_ses", "long"),
    ("uas", "long"),
)

PROBE_FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in PROBE_FIELDS)
DOUBLE_FIELDS: frozenset[str] = frozenset(n for n, t in PROBE_FIELDS if t == "double")

# Metrics read by the nine built-in rules; an explicit null in one of them
# makes a message undecodable.
READ_METRICS: tuple[str, ...] = (
    "es", "davg", "rate", "davg_far", "loss_far", "miso_far", "davg_near", "loss_near", "miso_near",
)

SERIES_KEYS: tuple[str, ...] = ("record_key", "task_id", "monitor_id")
ORDER_COLUMN = "seq"


def _spark_type(kind: str) -> T.DataType:
    return T.LongType() if kind == "long" else T.DoubleType()


PAYLOAD_SCHEMA = T.StructType([T.StructField(n, _spark_type(t), True) for n, t in PROBE_FIELDS])

# Typed probe history: arrival position, message key, then the payload.
SAMPLE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("record_key", T.StringType(), True)]
    + list(PAYLOAD_SCHEMA.fields)
)

# Raw records of the probe topic, as stored or as delivered by a broker.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("record_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("append_ts", T.TimestampType(), True),
])

# One raise or clear.  ``stream_id`` is the series' message key.
ALERT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.StringType(), True),
    T.StructField("level", T.IntegerType(), True),
    T.StructField("cat", T.StringType(), True),
    T.StructField("msg", T.StringType(), True),
    T.StructField("stream_id", T.StringType(), True),
    T.StructField("monitor_id", T.LongType(), True),
    T.StructField("task_id", T.LongType(), True),
    T.StructField("threshold", T.DoubleType(), True),
])
ALERT_COLUMNS: tuple[str, ...] = tuple(f.name for f in ALERT_SCHEMA.fields)

RAISE_LEVEL = 4
CLEAR_LEVEL = 1
