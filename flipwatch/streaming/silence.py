"""Alerts on series that stop reporting, while they are silent.

No message tells that a series is silent, so every series keeps a timer in event time.  It
runs out once the topic has gone on for longer than the allowed gap, and each message of
the series sets it anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flipwatch.schema import CLEAR_LEVEL, RAISE_LEVEL, SERIES_KEYS
from flipwatch.sources import probes

OUTPUT = "level int, at long, last_heard long, record_key string, task_id long, monitor_id long"


def find_silences(last: int | None, silent: bool, heard: np.ndarray, gap: int) -> list[tuple[int, int, int]]:
    """Alerts (level, time, last heard) that follow from new messages of a series.

    ``heard`` holds their times in order, all after ``last``.  ``silent`` says that the
    silence since ``last`` has been reported already.
    """
    times = heard if last is None else np.concatenate([[last], heard])
    ended = np.diff(times) > gap
    if silent:
        ended[:1] = True
    alerts = []
    for i in np.flatnonzero(ended):
        before, back = int(times[i]), int(times[i + 1])
        if i or not silent:
            alerts.append((RAISE_LEVEL, before + gap, before))
        alerts.append((CLEAR_LEVEL, back, before))
    return alerts


def make_watch(gap: int):
    """The function that follows one series; all times are in microseconds."""
    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, silent = state.get if state.exists else (None, False)
        alerts = []
        if not state.hasTimedOut:
            heard = np.unique(np.concatenate([c["heard"].to_numpy() for c in chunks]))
            heard = heard if last is None else heard[heard > last]
            if len(heard):
                alerts = find_silences(last, silent, heard, gap)
                last, silent = int(heard[-1]), False
        due = (last + gap) // 1000 - 1  # the watermark is a millisecond behind the topic
        if not silent and (state.hasTimedOut or due < state.getCurrentWatermarkMs()):
            alerts.append((RAISE_LEVEL, last + gap, last))
            silent = True
        state.update((last, silent))
        if not silent:
            state.setTimeoutTimestamp(due)
        if alerts:
            out = pd.DataFrame(alerts, columns=["level", "at", "last_heard"])
            ids = {name: pd.array([None if pd.isna(v) else int(v)] * len(out), dtype="Int64") for name, v in zip(SERIES_KEYS[1:], key[1:])}
            yield out.assign(record_key=key[0], **ids)

    return watch


def silence_alerts(messages: DataFrame, gap: timedelta, disorder: timedelta = timedelta(0)) -> DataFrame:
    """A raise when more than ``gap`` passes without a message of a series, and a clear when it returns.

    ``messages`` is a stream of topic records.  Time is that of their ``append_ts``, and
    every message moves it on, but only those that can be decoded are signs of life.
    Where partitions are read unevenly, ``disorder`` is how far apart they may be: raises
    wait that much longer, and messages that are later still don't count.  Columns: ``level``, ``at``, ``last_heard`` and the series.
    """
    # A millisecond more, as Spark drops messages that are exactly as old as the watermark.
    timed = messages.withWatermark("append_ts", f"{disorder // timedelta(milliseconds=1) + 1} milliseconds")
    alive = probes.split_decoded(probes.classify(timed, ["append_ts"]), ["append_ts"])[0]
    alerts = alive.select(*SERIES_KEYS, "append_ts", F.unix_micros("append_ts").alias("heard")).groupBy(*SERIES_KEYS).applyInPandasWithState(
        make_watch(gap // timedelta(microseconds=1)), outputStructType=OUTPUT, stateStructType="last long, silent boolean",
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)
    return alerts.select(
        "level", F.timestamp_micros("at").alias("at"), F.timestamp_micros("last_heard").alias("last_heard"),
        F.col("record_key").alias("stream_id"), "monitor_id", "task_id")
