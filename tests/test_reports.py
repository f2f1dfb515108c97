"""Reports over verdicts against plain loops over every sample."""

from collections import defaultdict

import pandas as pd
import pytest

from flipwatch.operators.layout import SkewPolicy
from flipwatch.plans import batch, jobs
from flipwatch.rules import BUILTIN_NAMES
from flipwatch.sources import tables


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return tables.read_probe_samples(spark, sf001)


@pytest.fixture(scope="module")
def verdicts(samples):
    """Per series, its samples in order: (seq, names of the violated rules)."""
    out = defaultdict(list)
    for r in batch.verdict_table(samples).orderBy("seq").collect():
        out[r.record_key, r.monitor_id, r.task_id].append((r.seq, [n for n in BUILTIN_NAMES if r[f"v_{n}"]]))
    return out


@pytest.mark.parametrize("skew", [{}, {"skew": SkewPolicy(max_series_rows=40, block_rows=32)}])
def test_incidents_and_episodes(samples, verdicts, skew):
    incidents, episodes = [], []
    for series, places in verdicts.items():
        for names in (None, *BUILTIN_NAMES):
            start = None
            for i, (seq, violated) in enumerate([*places, (None, [])]):
                on = bool(violated) if names is None else names in violated
                if on and start is None:
                    start = i
                elif not on and start is not None:
                    if names is None:
                        rules = sorted({n for _, v in places[start:i] for n in v})
                        incidents.append((places[start][0], *series, seq, i - start, rules))
                    else:
                        episodes.append((names, places[start][0], *series, seq, i - start))
                    start = None
    assert incidents and episodes
    assert sorted(map(tuple, batch.alert_incidents(samples, **skew).collect()), key=repr) == sorted(incidents, key=repr)
    assert sorted(map(tuple, batch.alert_episodes(samples, **skew).collect()), key=repr) == sorted(episodes, key=repr)


def test_account_report(samples, verdicts):
    owner = {r.seq: (r.account_id, r.timestamp) for r in samples.select("seq", "account_id", "timestamp").collect()}
    total, violating, hit = defaultdict(int), defaultdict(int), defaultdict(set)
    for series, places in verdicts.items():
        for seq, violated in places:
            account, ms = owner[seq]
            day = None if ms is None else (pd.Timestamp(0) + pd.Timedelta(milliseconds=ms)).date()
            total[account, day] += 1
            for name in violated:
                violating[account, day, name] += 1
                hit[account, day, name].add(series)
    want = {(*k, n, c, violating[*k, n], len(hit[*k, n]), 100 * violating[*k, n] / c) for k, c in total.items() for n in BUILTIN_NAMES}
    assert {tuple(r) for r in batch.account_violation_report(samples).collect()} == want


def test_silent_open_alerts(spark, sf001):
    messages = tables.read_probe_messages(spark, sf001)
    times = {r.seq: r.append_ts for r in messages.collect()}
    last, opened = {}, {}
    for r in jobs.decode_probes(spark, sf001).collect():
        key = r.record_key, r.monitor_id, r.task_id
        last[key] = max(last.get(key, times[r.seq]), times[r.seq])
    for r in jobs.probe_alerting_batch(spark, sf001).orderBy("seq").collect():
        opened[r.rule, r.stream_id, r.monitor_id, r.task_id] = r.seq if r.level == 4 else None
    end = max(times.values())
    want = {(rule, seq, *s, last[*s,]) for (rule, *s), seq in opened.items()
            if seq is not None and end - last[*s,] > pd.Timedelta(hours=24)}
    assert want and {tuple(r) for r in jobs.silent_open_alerts(spark, sf001).collect()} == want
