"""Silence alerts against a plain loop over each series' messages."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from flipwatch.schema import MESSAGE_SCHEMA
from flipwatch.sources import probes, tables
from flipwatch.streaming import jobs, service
from flipwatch.streaming.replay import replay
from flipwatch.streaming.silence import find_silences, silence_alerts

HOUR = timedelta(hours=1)


def plain_silences(messages, gap):
    end = max(r.append_ts for r in messages.select("append_ts").collect())
    heard = defaultdict(set)
    for r in probes.split_decoded(probes.classify(messages, ["append_ts"]), ["append_ts"])[0].collect():
        heard[r.record_key, r.monitor_id, r.task_id].add(r.append_ts)
    out = set()
    for series, times in heard.items():
        times = sorted(times)
        for last, back in zip(times, [*times[1:], None]):
            if (back or end) - last > gap:
                out.add((4, last + gap, last, *series))
                if back:
                    out.add((1, back, last, *series))
    return out


@pytest.mark.parametrize("folder, batch_rows", [("sf0.001", 2_000_000), ("odd", 200)])
def test_silences_match_a_plain_loop(spark, data_root, folder, batch_rows):
    records = tables.read_probe_records(spark, os.path.join(data_root, folder))
    if folder == "sf0.001":
        found = jobs.stream_silence_alerts(spark, os.path.join(data_root, folder)).collect()
    else:
        root = replay(records, "silences", lambda stream, run: {"out": lambda path, checkpoint: [
            service.start(silence_alerts(stream, HOUR), path, checkpoint)]}, by="append_ts", batch_rows=batch_rows)
        found = spark.read.parquet(f"{root}/out").collect()
    want = plain_silences(records, HOUR)
    assert len(found) == len(want) and set(map(tuple, found)) == want and {r.level for r in found} == {1, 4}


def test_raises_while_a_series_is_silent_and_only_once(spark, tmp_path):
    # Made-up topic: "a" stops reporting and returns, while "b" and broken messages go on.
    start, written = datetime(2026, 3, 1), []

    def run(messages):
        n = len(written)
        rows = [(100 * n + i, key, value, 0, start + timedelta(minutes=m)) for i, (key, value, m) in enumerate(messages)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        alerts = silence_alerts(service.topic_stream(spark, f"{tmp_path}/topic"), HOUR)
        service.run(service.start(alerts, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        rows = spark.read.parquet(f"{tmp_path}/out").collect()
        new = sorted((r.stream_id, r.level, (r.at - start) / timedelta(minutes=1)) for r in rows if r not in written)
        written.extend(r for r in rows if r not in written)
        return new

    assert run([("a", "{}", 0), ("b", "{}", 0), ("b", "{}", 60)]) == []  # exactly an hour is no silence
    assert run([("b", "{}", 61), ("a", "broken", 62)]) == [("a", 4, 60)]
    assert run([("b", "{}", 70)]) == []
    assert run([("a", "{}", 200), (None, "broken", 201)]) == [("a", 1, 200), ("b", 4, 130)]


def test_a_late_message_ends_a_reported_silence():
    assert find_silences(0, True, np.array([5, 30]), 10) == [(1, 5, 0), (4, 15, 5), (1, 30, 5)]
    assert find_silences(None, False, np.array([5, 15]), 10) == []
