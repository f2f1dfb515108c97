"""Replay a stored topic through streaming queries.

The topic is landed once, cut by ranges of its order into files of bounded size.  A query
takes them in that order, a fixed number per micro-batch.  It starts once for each run and
resumes from the checkpoint of the run before.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flipwatch.functions.selection import kth_smallest
from flipwatch.session import configure, run_folder
from flipwatch.streaming import service

# About how many rows a micro-batch of a replay holds at most.
BATCH_ROWS = 2_000_000

# Starts queries that write to a path and keep their progress in a checkpoint folder.
Sink = Callable[[str, str], Sequence[StreamingQuery]]


def _place(messages: DataFrame, by: str) -> tuple[Column, Callable[[int], Column]]:
    """The ordering column as an integer, and the way back to a value of its type."""
    if dict(messages.dtypes)[by].startswith("timestamp"):
        return F.unix_micros(by), lambda v: F.timestamp_micros(F.lit(v))
    return F.col(by), F.lit


def cuts(messages: DataFrame, fractions: Sequence[float], by: str = "seq") -> list[int]:
    """The ceil(f * m)-th smallest of the m distinct places, for each fraction."""
    places = messages.select(_place(messages, by)[0].alias("place")).distinct().persist()
    try:
        m = places.count()
        wanted = sorted({max(1, math.ceil(f * m)) for f in fractions})
        return [kth_smallest(places, "place", k) for k in wanted if k < m]
    finally:
        places.unpersist()


def order_files(spark: SparkSession, path: str, start_ms: int) -> int:
    """Give the files of a folder modification times in the order of their names.

    A file stream takes files by that time, while parallel tasks finish in any order.
    Returns the time after the last file.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")), key=str)
    for i, file in enumerate(files):
        store.setTimes(file, start_ms + 1000 * i, -1)
    if files and store.getFileStatus(files[-1]).getModificationTime() != start_ms + 1000 * (len(files) - 1):
        raise RuntimeError(f"the store of {path} keeps no file times, so a stream can't take files in order")
    return start_ms + 1000 * len(files)


def replay(messages: DataFrame, purpose: str, sinks_for_run: Callable[[DataFrame, int], Mapping[str, Sink]],
           fractions: Sequence[float] = (1 / 3, 2 / 3), *, by: str = "seq", batch_rows: int = BATCH_ROWS) -> str:
    """Stream a stored topic in runs that end at the given fractions of it.

    ``sinks_for_run(stream, run)`` names the queries of a run, and each finds the checkpoint
    of its name again.  ``by`` is the column that orders the topic; rows of equal place stay
    in one micro-batch.  Returns the folder that holds what each sink wrote, under its name.
    """
    spark = configure(messages.sparkSession)
    root = run_folder(spark, purpose)
    ends = cuts(messages, fractions, by)
    value = _place(messages, by)[1]
    at_once, clock = spark.sparkContext.defaultParallelism, 0  # files of a micro-batch are read side by side
    for run, (lower, upper) in enumerate(zip([None, *ends], [*ends, None])):
        part = messages if lower is None else messages.where(F.col(by) > value(lower))
        part = part if upper is None else part.where(F.col(by) <= value(upper))
        landing = f"{root}/landing/run={run}"
        files = at_once * math.ceil(part.count() / batch_rows) or 1
        part.repartitionByRange(files, by).write.parquet(landing)
        clock = order_files(spark, landing, clock)
        # Each run reads its own folder and those before it, as a topic that has grown.
        stream = service.file_stream(spark, f"{root}/landing/*", messages.schema, files_per_trigger=at_once)
        started = [start(f"{root}/{name}", f"{root}/_checkpoints/{name}") for name, start in sinks_for_run(stream, run).items()]
        for query in chain.from_iterable(started):
            service.run(query)
    return root
