"""Probe decoding and the alert wire format."""

import json
import math

from pyspark.sql import functions as F

from flipwatch.plans import batch
from flipwatch.schema import MESSAGE_SCHEMA, PROBE_FIELDS, READ_METRICS
from flipwatch.sources import alert_codec, probes
from flipwatch.sources.tables import read_probe_messages, read_probe_samples

NUMERIC = __import__("re").compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def python_decode(value):
    """Brute-force reading of one message: (fields, rejected?)."""
    if value is None:
        return None, True
    try:
        pairs = json.loads(value, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None, True
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return None, True
    obj = {}
    for k, v in pairs[1]:
        obj[k] = v
    out = {}
    for name, kind in PROBE_FIELDS:
        if name not in obj:
            out[name] = 0
            continue
        v = obj[name]
        if v is None:
            if name in READ_METRICS:
                return None, True
            out[name] = None
            continue
        if isinstance(v, tuple) or isinstance(v, (bool, list)):
            return None, True
        if isinstance(v, str):
            if not NUMERIC.match(v):
                return None, True
            if kind == "long" and not v.strip().lstrip("+-").isdigit():
                return None, True
            v = float(v) if kind == "double" else int(v)
        out[name] = int(math.trunc(v)) if kind == "long" else float(v)
    return out, False


def test_decoder_matches_brute_force(spark, data_root):
    odd = f"{data_root}/odd"
    msgs = read_probe_messages(spark, odd)
    decoded = {r["seq"]: r.asDict() for r in probes.decode_probes(msgs).collect()}
    rejected = {r["seq"] for r in probes.decode_rejects(msgs).collect()}
    raw = {}
    for r in msgs.select("seq", "value").collect():
        raw.setdefault(r["seq"], r["value"])
    assert set(decoded) | rejected == set(raw)
    assert not set(decoded) & rejected
    for seq, value in raw.items():
        want, bad = python_decode(value)
        assert (seq in rejected) == bad, value
        if not bad:
            got = decoded[seq]
            for name, _ in PROBE_FIELDS:
                a, b = got[name], want[name]
                assert (a is None and b is None) or a == b or (a != a and b != b), (name, value)


def test_decoding_cases(spark):
    # Made-up messages covering each decoding rule.
    cases = [
        ('{}', False), ('{"es":1,"x":{"deep":[1,2]}}', False), ('{"es":"12"}', False), ('{"es":12.7}', False),
        ('{"task_id":null}', False), ('{"dmin":null}', False), ('{"es":null}', True), (None, True),
        ('null', True), ('{bad', True), ('', True), ('[{"es":1}]', True), ('{"es":"abc"}', True),
        ('{"es":true}', True), ('{"es":1,"es":2}', False),
        ('{"es": 1},0] x', True), ('{"es":1},false] x', True), ('{"es":1},0]', True), ('{"es":1}] x', True), ('{"x":[1,[2]],"es":1}', False),
        ('{"rate":"NaN"}', True), ('{"rate":" -Infinity "}', True), ('{"rate":"+inf"}', True), ('{"rate":"1e2"}', False),
    ]
    rows = [(i, "k", v, 0, None) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    rejected = {r["seq"] for r in probes.decode_rejects(df).collect()}
    assert rejected == {i for i, (_, bad) in enumerate(cases) if bad}
    good = {r["seq"]: r for r in probes.decode_probes(df).collect()}
    assert good[2]["es"] == 12 and good[3]["es"] == 12 and good[14]["es"] == 2
    assert good[4]["task_id"] is None and good[0]["task_id"] == 0


def test_alert_round_trip(spark, sf001):
    rows = batch.alert_table(read_probe_samples(spark, sf001), with_type=True)
    encoded = rows.select(
        "rule", "seq", F.col("stream_id").alias("msg_key"),
        alert_codec.alert_value(F.col("threshold_type")).alias("value"),
    )
    back = alert_codec.decode_alerts(encoded, keep=("rule",)).select(*rows.columns[:10])
    original = rows.drop("threshold_type")
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0
    sample = {r["rule"]: r["value"] for r in encoded.collect()}
    assert '"threshold":80}' in sample["sla"]
    assert '"threshold":150.0}' in sample["davg"]


def test_decode_alerts_rejects_foreign_shapes(spark):
    # Made-up alert messages: valid, unknown field, wrong type, bad JSON.
    vals = [
        '{"ts":"2026-01-01T00:00Z","level":4,"cat":"C","msg":"m","data":{"stream_id":"s","monitor_id":1,'
        '"task_id":2,"threshold":80}}',
        '{"ts":"x","level":4,"extra":1}',
        '{"level":"4"}',
        '{"ts":"x"',
        '{"data":{"stream_id":5}}',
        '{"data":null,"level":1}',
        '{"level":1},0] x',
    ]
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(vals)], "seq long, msg_key string, value string")
    got = {r["seq"] for r in alert_codec.decode_alerts(df).collect()}
    assert got == {0, 5}
