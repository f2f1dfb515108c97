"""Alert messages on the wire, and back.

An alert message is keyed by the alerted stream name and holds compact JSON,
fields in this order::

    {"ts": ..., "level": 4, "cat": ..., "msg": ...,
     "data": {"stream_id": ..., "monitor_id": ..., "task_id": ..., "threshold": 80}}

Nulls are written out.  A threshold prints as an integer when its rule's
threshold is typed ``long`` and with a fraction digit otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipwatch.session import configure
from flipwatch.sources.probes import sole_json

ALERT_FIELDS = ("ts", "level", "cat", "msg", "data")
DATA_FIELDS = ("stream_id", "monitor_id", "task_id", "threshold")


_TEXT = r'(?:null|"[^"\\\x00-\x1F]*+")'
_WHOLE = r"(?:null|0|-?[1-9][0-9]{0,17}+)"
# An alert as this module writes it, without escapes in its texts.  All of these are valid.
PLAIN = (
    rf'\A\{{"ts":{_TEXT},"level":[0-9],"cat":{_TEXT},"msg":{_TEXT},"data":\{{"stream_id":{_TEXT},'
    rf'"monitor_id":{_WHOLE},"task_id":{_WHOLE},"threshold":-?[1-9][0-9]{{0,14}}+(?:\.[0-9]{{1,6}}+)?\}}\}}\z'
)
_TYPED = "ts string, level int, cat string, msg string, data struct<stream_id: string, monitor_id: bigint, task_id: bigint, threshold: double>"


def threshold_json(threshold: Column, threshold_type: Column) -> Column:
    """The threshold as a VARIANT, so it prints as ``80`` or ``150.0``."""
    return F.when(
        threshold_type == F.lit("long"), threshold.cast("bigint").cast("variant")
    ).otherwise(threshold.cast("variant"))


def alert_value(threshold_type: Column) -> Column:
    """JSON text of one alert row (alert columns must be in scope)."""
    payload = F.struct(
        F.col("ts").alias("ts"),
        F.col("level").alias("level"),
        F.col("cat").alias("cat"),
        F.col("msg").alias("msg"),
        F.struct(
            F.col("stream_id").alias("stream_id"),
            F.col("monitor_id").alias("monitor_id"),
            F.col("task_id").alias("task_id"),
            threshold_json(F.col("threshold"), threshold_type).alias("threshold"),
        ).alias("data"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def encode_alerts(alerts: DataFrame, threshold_type: Column | None = None) -> DataFrame:
    """``rule, seq, msg_key, value`` for alert rows.

    ``threshold_type`` defaults to the ``threshold_type`` column of ``alerts``.
    """
    ttype = F.col("threshold_type") if threshold_type is None else threshold_type
    return alerts.select(
        "rule", "seq", F.col("stream_id").alias("msg_key"), alert_value(ttype).alias("value")
    )


def _only_fields(obj: Column, allowed: tuple[str, ...]) -> Column:
    keys = F.json_object_keys(F.to_json(obj))
    return F.forall(keys, lambda k: k.isin(*allowed))


def _typed_ok(value: Column, allowed: tuple[str, ...]) -> Column:
    """Absent, JSON null, or one of the allowed variant types."""
    t = F.schema_of_variant(value)
    ok = t.isin(*allowed)
    if "DECIMAL" in allowed:
        ok = ok | t.startswith("DECIMAL")
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False)) | ok


def decode_alerts(messages: DataFrame, key_column: str = "msg_key", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed alert rows from a stored alert topic; invalid messages are left out.

    Valid means a JSON object with only the fields ``ts`` (text), ``level``
    (integer), ``cat``, ``msg`` (text) and ``data``, where ``data`` is an object
    with only ``stream_id`` (text), ``monitor_id``, ``task_id`` (integers) and
    ``threshold`` (number).  Any of them may be null or absent.  ``keep``
    names extra columns of ``messages`` to pass through.
    """
    configure(messages.sparkSession)
    # A generator keeps the optimizer from parsing the value anew for every field.
    told_apart = messages.withColumn("_plain", F.coalesce(F.col("value").rlike(PLAIN), F.lit(False)))
    plain, vv = F.col("_plain"), F.col("_v")
    staged = told_apart.select("*", F.inline(F.array(F.struct(
        F.from_json(F.when(plain, F.col("value")), _TYPED).alias("_a"), sole_json(F.when(~plain, F.col("value"))).alias("_v")))))

    def field(path: str) -> Column:
        return F.variant_get(vv, path, "variant")

    data = field("$.data")
    data_ok = (
        data.isNull()
        | F.coalesce(F.is_variant_null(data), F.lit(False))
        | (F.schema_of_variant(data).startswith("OBJECT") & _only_fields(data, DATA_FIELDS))
    )
    valid = (
        vv.isNotNull()
        & F.schema_of_variant(vv).startswith("OBJECT")
        & _only_fields(vv, ALERT_FIELDS)
        & _typed_ok(field("$.ts"), ("STRING",))
        & _typed_ok(field("$.level"), ("BIGINT",))
        & _typed_ok(field("$.cat"), ("STRING",))
        & _typed_ok(field("$.msg"), ("STRING",))
        & data_ok
        & _typed_ok(field("$.data.stream_id"), ("STRING",))
        & _typed_ok(field("$.data.monitor_id"), ("BIGINT",))
        & _typed_ok(field("$.data.task_id"), ("BIGINT",))
        & _typed_ok(field("$.data.threshold"), ("BIGINT", "DOUBLE", "DECIMAL"))
        & F.coalesce(F.try_variant_get(vv, "$.level", "bigint").between(-(2**31), 2**31 - 1), F.lit(True))
    )

    def value(path: str, kind: str) -> Column:
        return F.when(plain, F.col(f"_a.{path}")).otherwise(F.try_variant_get(vv, f"$.{path}", kind))

    return staged.filter(plain | F.coalesce(valid, F.lit(False))).select(
        F.col("seq"),
        F.col(key_column).alias("msg_key"),
        value("ts", "string").alias("ts"),
        value("level", "int").alias("level"),
        value("cat", "string").alias("cat"),
        value("msg", "string").alias("msg"),
        value("data.stream_id", "string").alias("stream_id"),
        value("data.monitor_id", "bigint").alias("monitor_id"),
        value("data.task_id", "bigint").alias("task_id"),
        value("data.threshold", "double").alias("threshold"),
        *[F.col(c) for c in keep],
    )
