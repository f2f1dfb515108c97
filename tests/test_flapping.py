"""Series that flip often, against a plain count over all windows."""

from collections import defaultdict

from flipwatch.operators.layout import SkewPolicy
from flipwatch.plans import batch
from flipwatch.sources.tables import read_probe_samples


def test_flapping_matches_a_plain_count(spark, sf001):
    samples = read_probe_samples(spark, sf001)
    places, flips = defaultdict(list), defaultdict(set)
    for r in samples.select("record_key", "monitor_id", "task_id", "seq").orderBy("seq").collect():
        places[r.record_key, r.monitor_id, r.task_id].append(r.seq)
    for r in batch.alert_table(samples).collect():
        flips[r.stream_id, r.monitor_id, r.task_id, r.rule].add(r.seq)
    want = set()
    for key, at in flips.items():
        seqs = places[key[:3]]
        counts = [sum(s in at for s in seqs[max(0, i - 59):i + 1]) for i in range(len(seqs))]
        if max(counts) > 1:
            want.add((*key, max(counts), next(s for s, n in zip(seqs, counts) if n > 1), len(at)))
    columns = ["stream_id", "monitor_id", "task_id", "rule", "max_flips", "first_seq", "flips"]
    assert want
    for skew in ({}, {"skew": SkewPolicy(max_series_rows=40, block_rows=32)}):
        got = batch.alert_flapping(samples, k=1, window=60, **skew).select(columns).collect()
        assert {tuple(r) for r in got} == want
