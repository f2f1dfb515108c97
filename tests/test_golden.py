"""Exact raise and clear positions on small hand-made series."""

import pytest

from flipwatch.operators.detect import detect
from flipwatch.rules import as_coded_pack, builtin_rule, standard_pack
from tests.helpers import samples_frame, series

NAN = float("nan")


def transitions(spark, rows, rules):
    out = detect(samples_frame(spark, rows), rules).select("rule", "seq", "level").collect()
    return sorted((r["rule"], r["seq"], r["level"]) for r in out)


@pytest.mark.parametrize("rule,threshold,samples,expected", [
    ("sla", 80, [60] * 50 + [20] * 50, [(12, 4)]),
    ("rate", 50.0, [0.0] * 100, [(12, 4)]),
    ("sla", 70, [60] * 50 + [20] * 50, [(12, 4), (54, 1)]),
    ("sla", 80, [60] * 11, []),
    ("sla", 80, [60] * 4 + [0] + [60] * 4 + [0] + [60] * 4, [(14, 4)]),
    ("sla", 80, [60] * 11 + [0] * 4 + [60], []),
    ("sla", 80, [60] * 12 + [0] * 4 + [60] * 12, [(12, 4), (16, 1), (28, 4)]),
    ("rate", 50.0, [50.0] * 12 + [50.25] * 4, [(12, 4), (16, 1)]),
    ("loss_far", 20, [20] * 12 + [19] * 4, [(12, 4), (16, 1)]),
    ("davg", 150.0, [150.0] * 6, [(6, 4)]),
    ("davg", 150.0, [900.0] + [0.0] * 6, [(1, 4), (7, 1)]),
    ("davg", 0.1, [0.1, 0.2, 0.3], []),
    ("davg_far", 150.0, [NAN] * 15, []),
])
def test_golden_sequences(spark, rule, threshold, samples, expected):
    metric = "es" if rule == "sla" else rule
    rows = series(metric, samples)
    got = transitions(spark, rows, [builtin_rule(rule, threshold)])
    assert got == [(rule, seq, level) for seq, level in expected]


def test_deployed_replay_scenario_as_coded(spark):
    # A replay of 50 samples with es = 60, then 50 with es = 20, all under a null key.
    rows = series("es", [60] * 50 + [20] * 50, record_key=None, task_id=0, monitor_id=0, rate=0.0)
    out = detect(samples_frame(spark, rows), as_coded_pack()).collect()
    got = sorted((r["rule"], r["seq"], r["level"], r["msg"], r["stream_id"]) for r in out)
    assert got == [
        ("rate", 12, 4, "Data rate is below 50.0 mbps!", None),
        ("sla", 12, 4, "SLA is above 80%!", None),
    ]


def test_loss_far_quirk(spark):
    rows = series("loss_far", [200] * 12)
    std = {r for r, _, _ in transitions(spark, rows, standard_pack())}
    coded = {r for r, _, _ in transitions(spark, rows, as_coded_pack())}
    assert std == {"loss_far"}
    assert coded == {"loss_far", "miso_far", "loss_near", "miso_near"}


def test_series_do_not_mix(spark):
    rows = [{"seq": i + 1, "es": 60, "task_id": i % 2} for i in range(22)]
    assert transitions(spark, rows, [builtin_rule("sla")]) == []


def test_payload_stream_id_is_not_the_key(spark):
    rows = [{"seq": i + 1, "es": 60, "stream_id": 1000 + i} for i in range(12)]
    assert transitions(spark, rows, [builtin_rule("sla")]) == [("sla", 12, 4)]
