"""Message identity on streams, strict decoding and alert times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flipwatch.operators.detect import alert_time, sample_clock
from flipwatch.sources import alert_codec, probes
from flipwatch.streaming import service


def test_each_message_lands_once_whatever_its_offset(spark, tmp_path):
    batch = spark.createDataFrame([(p, s, f"k{p}{s}") for p in (0, 1) for s in range(4)], "topic_partition int, seq long, value string")
    path = str(tmp_path / "table")
    service.append_new(batch.union(batch), path)
    service.append_new(batch, path)  # the whole batch again, as after a restart
    service.append_new(batch.selectExpr("topic_partition + 2 AS topic_partition", "seq", "value"), path)
    assert spark.read.parquet(path).groupBy("topic_partition").count().orderBy("topic_partition").collect() == [(p, 4) for p in range(4)]


# Made-up broken payloads.
@pytest.mark.parametrize("value, good", [
    ('{"es": 1}', True), (' {"es": "12"} \n', True), ('{"es": 1} xyz', False), ('{"es": 1}, 2', False), ('{"es": 1}, {"es": 2}', False),
    ('{"es": "12d"}', False), ('{"davg": "1f"}', False), ('{"davg": "0x1p3"}', False), ('{"other": "12d"}', True), ("[1]", False), ("", False),
])
def test_only_one_json_object_with_plain_numbers_decodes(spark, value, good):
    rows = probes.classify(spark.createDataFrame([(1, "k", value)], "seq long, record_key string, value string")).collect()
    assert (rows[0]["reason"] is None) == good


def test_alert_times_are_utc_and_null_out_of_range(spark):
    ms = int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.UTC).timestamp() * 1000)
    df = spark.createDataFrame([(ms,), (2**63 - 1,), (-1,)], "timestamp long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = [r[0] for r in df.select(alert_time(sample_clock(), spark)).collect()]
            assert got == ["2026-03-08T02:30Z", None, "1969-12-31T23:59Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)




def test_plain_messages_are_read_as_all_others(spark):
    # Made-up messages; an extra field that holds a list keeps the second form from being plain.
    bodies = ['"es":12', '"es":12.7,"davg":12.7', '"es":-3.9,"rate":0.25', '"es":0,"es":5', '"timestamp":1772409636139,"x_1":4',
              '"timestamp":999999999999999', '"es":99999999.999999', ' "es" : 1 ,\n "dmin" : -20.000001 ', '"es":01', '"es":1.', '"es":-0.5',
              '"es":1234567890123456789', '"es":1e2', '"es":null', '"es":"7"', '"es":1,', '"es" 1']
    schema = "seq long, record_key string, value string"
    plain = spark.createDataFrame([(i, "k", "{" + b + "}") for i, b in enumerate(bodies)], schema)
    other = spark.createDataFrame([(i, "k", '{"other":[],' + b + "}") for i, b in enumerate(bodies)], schema)
    fast, slow = (sorted(map(tuple, probes.classify(m).drop("value").collect())) for m in (plain, other))
    assert fast == slow and {r[0] for r in fast if r[-1] is None} >= set(range(8))
    assert plain.where(F.col("value").rlike(probes.PLAIN)).count() == 8 and other.where(F.col("value").rlike(probes.PLAIN)).count() == 0


def test_long_messages_that_are_not_plain_are_told_apart_quickly(spark):
    long = "{" + ",".join(f'"field_{i}": 123456789012' for i in range(60)) + ', "last": oops}'
    assert spark.range(2000).where(F.concat(F.lit(long), F.col("id").cast("string")).rlike(probes.PLAIN)).count() == 0


def test_alerts_as_written_are_read_as_all_others(spark):
    # Made-up alerts; a space keeps the second form from being plain.
    text = '{"ts":%s,"level":4,"cat":"Delay","msg":"a: {b}, é","data":{"stream_id":%s,"monitor_id":%s,"task_id":null,"threshold":%s}}'
    values = [text % v for v in [('"2026-03-02T00:00Z"', '"s0"', "10100035", "80"), ("null", "null", "null", "150.5"), ('""', '"s"', "0", "-7.25")]]
    rejected = [text % v for v in [("5", '"s"', "1", "80"), ("null", '"s"', '"1"', "80"), ("null", '"s"', "1", "080")]]
    schema = "seq long, msg_key string, value string"
    plain = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values + rejected)], schema)
    other = plain.withColumn("value", F.concat(F.lit(" "), F.col("value")))
    fast, slow = (alert_codec.decode_alerts(m).orderBy("seq").collect() for m in (plain, other))
    assert fast == slow and [r.seq for r in fast] == [0, 1, 2] and fast[2].threshold == -7.25
    assert plain.where(F.col("value").rlike(alert_codec.PLAIN)).count() == 3
