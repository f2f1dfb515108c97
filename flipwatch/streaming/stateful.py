"""Keyed stateful rule evaluation for streams.

One ``applyInPandasWithState`` call evaluates every rule.  Spark computes each rule's
inputs, so that only flags and tested values go to Python; there the rows of each series are
put in order and folded into its state (see :mod:`flipwatch.streaming.fold`).  Alert rows
and JSON are built from the result just as in batch.

Most series have few rows in a micro-batch, and a call for each would cost more than the
rules.  So series are spread over a fixed number of groups, and one call follows all series
of a group.  A task holds the rows that one group has in one micro-batch, so the size of
micro-batches bounds its memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flipwatch.operators.detect import PAYLOAD_TIMES, Evaluated
from flipwatch.rules import KOfNRule, MovingAverageRule, Rule, WindowPredicateRule, measure
from flipwatch.schema import ORDER_COLUMN, SERIES_KEYS
from flipwatch.streaming.fold import fold_series

# Groups that series are spread over.  A checkpoint depends on this number.
SERIES_GROUPS = 1024
# ``series`` names the series of a group, and the other fields refer to them by their place in it.
# ``ends`` holds the last position folded from each topic partition, for the series in ``ends_of``.
STATE_SCHEMA = (
    "ends array<struct<topic_partition: int, seq: long>>, "
    "rules array<struct<tag: string, `values`: array<double>, missing: array<int>, series: array<int>, sizes: array<int>, "
    "exceeded: array<boolean>>>, ends_of array<int>, series array<string>"
)
NO_TIME = PAYLOAD_TIMES[0] - 1  # stands for a payload time that is null or out of range


def input_columns(rule: Rule, i: int) -> list[Column]:
    """What rule number ``i`` reads from a sample, as doubles."""
    if isinstance(rule, KOfNRule):
        inputs = [rule.breach()]
    elif isinstance(rule, MovingAverageRule):
        inputs = [measure(rule.metric)]
    else:
        inputs = [F.col(c) for c in rule.columns]
    return [c.cast("double").alias(f"_x{i}_{j}") for j, c in enumerate(inputs)]


def rule_inputs(rules: Sequence[Rule], rows: pd.DataFrame) -> list[np.ndarray]:
    """Per rule, its :func:`input_columns` as one array."""
    return split_inputs(rules, rows[[c for c in rows.columns if c.startswith("_x")]].to_numpy(dtype="float64"))


def split_inputs(rules: Sequence[Rule], values: np.ndarray) -> list[np.ndarray]:
    """The columns of ``values`` that belong to each rule."""
    widths = [len(r.columns) if isinstance(r, WindowPredicateRule) else 1 for r in rules]
    ends = np.cumsum(widths)
    return [values[:, end - width:end] for width, end in zip(widths, ends)]


def series_name(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """The keys of a series as one text; ids come first, as they hold no colon."""
    text, *ids = keys
    return F.concat(*[F.concat(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(":")) for c in ids],
                    F.coalesce(F.concat(F.lit("="), F.col(text)), F.lit("")))


def series_keys(name: Column, keys: Sequence[str] = SERIES_KEYS) -> list[Column]:
    """The keys that :func:`series_name` made a text of."""
    text, *ids = keys
    parts = F.split(name, ":", len(keys))
    return [F.when(parts[len(ids)] != "", F.substr(parts[len(ids)], F.lit(2))).alias(text),
            *[F.when(parts[i] != "", parts[i]).cast("long").alias(c) for i, c in enumerate(ids)]]


def last_positions(series: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest position in each topic partition for each series, in order of both."""
    at = np.lexsort((places[:, 0], places[:, 1], series))
    series, places = series[at], places[at]
    ends = np.ones(len(at), dtype=bool)
    ends[:-1] = (np.diff(series) != 0) | (np.diff(places[:, 1]) != 0)
    return series[ends], places[ends]


def in_order(series: np.ndarray, places: np.ndarray, ends_of: np.ndarray, ends: np.ndarray, order: Sequence[np.ndarray]) -> np.ndarray:
    """Which rows are new, each message once, by series and in the order in which they count.

    ``places`` and ``ends`` hold position and topic partition of each row and of the last
    ones folded before, which belong to ``series`` and ``ends_of``.
    """
    owner = np.concatenate([ends_of, series])
    seq, partition = np.concatenate([ends[:, :2], places[:, :2]]).T
    old = np.arange(len(owner)) < len(ends)
    # The end of each partition comes first, then its rows by position.
    at = np.lexsort((seq, ~old, partition, owner))
    same = (np.diff(owner[at]) == 0) & (np.diff(partition[at]) == 0)
    head = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(at)), 0))
    known = old[at] | (old[at][head] & (seq[at] <= seq[at][head]))
    known[1:] |= same & (np.diff(seq[at]) == 0)
    new = np.sort(at[~known]) - len(ends)
    return new[np.lexsort([c[new] for c in (places[:, 1], *reversed(order), series)])]


def make_fold(rules: Sequence[Rule], order: Sequence[str], flips_only: bool):
    """The function that follows the series of one group.

    The column ``series`` tells them apart; without it, the group is a single series.
    """
    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = list(chunks)

        def column(name: str) -> np.ndarray:
            return np.concatenate([c[name].to_numpy() for c in rows])

        places, inputs = np.stack(column("places")), np.stack(column("inputs")).astype("float64", copy=False)
        ends, entries, ends_of, names = state.get if state.exists else ([], [], [], [])
        entries = {tag: tuple(entry) for tag, *entry in entries}
        ends = np.array([(seq, p) for p, seq in ends], dtype="int64").reshape(-1, 2)
        ends_of = np.array(ends_of, dtype="int64")
        numbers = {name: i for i, name in enumerate(names)}
        named = column("series").tolist() if "series" in rows[0] else [""] * len(places)
        series = np.array([numbers.setdefault(name, len(numbers)) for name in named])
        new = in_order(series, places, ends_of, ends, [
            places[:, 0] if c == ORDER_COLUMN else places[:, 1] if c == "topic_partition" else column(c) for c in order])
        if not len(new):
            return
        places, series = places[new], series[new]
        verdicts, flips, entries = fold_series(rules, split_inputs(rules, inputs[new]), entries, series)
        ends_of, ends = last_positions(np.concatenate([ends_of, series]), np.concatenate([ends, places[:, :2]]))
        names = list(numbers)
        state.update(([(p, seq) for seq, p in ends.tolist()], [(tag, *entry) for tag, entry in entries.items()], ends_of.tolist(), names))
        flags = np.stack([*verdicts, *flips])
        if flips_only:
            flipped = flags[len(rules):].any(axis=0)
            if not flipped.any():
                return
            places, flags, series = places[flipped], flags[:, flipped], series[flipped]
        yield pd.DataFrame({"places": list(places), "flags": list(flags.T), "series": [names[i] for i in series.tolist()]})

    return fold


def evaluate_stream(samples: DataFrame, rules: Sequence[Rule], *, order: Sequence[str] = (ORDER_COLUMN,),
                    flips_only: bool = False) -> Evaluated:
    """Per-row verdicts and flips of ``rules`` over a stream of typed samples.

    ``samples`` also needs ``topic_partition``, which with ``seq`` tells messages apart:
    one at or before the last position folded from its partition is a copy and counts
    once, while a series that moves to a partition with lower positions goes on.
    ``order`` names the columns that order a series within a micro-batch.  With
    ``flips_only``, only samples that flip a verdict come out.
    """
    rules = tuple(rules)
    time = F.when(F.col("timestamp").between(*PAYLOAD_TIMES), F.col("timestamp"))
    extra = [c for c in order if c != ORDER_COLUMN and c != "topic_partition"]
    places = F.array(F.col(ORDER_COLUMN), F.coalesce("topic_partition", F.lit(-1)).cast("long"), F.coalesce(time, F.lit(NO_TIME)))
    slim = samples.select(series_name().alias("series"), *extra, places.alias("places"),
                          F.array(*[c for i, r in enumerate(rules) for c in input_columns(r, i)]).alias("inputs"))
    grouped = slim.withColumn("series_group", F.pmod(F.xxhash64("series"), F.lit(SERIES_GROUPS)))
    out = grouped.groupBy("series_group").applyInPandasWithState(
        make_fold(rules, order, flips_only),
        outputStructType="places array<long>, flags array<boolean>, series string",
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    frame = out.select(
        F.col("places")[0].alias("seq"), F.col("places")[1].cast("int").alias("topic_partition"), F.col("places")[2].alias("timestamp"),
        *series_keys(F.col("series")), *[F.col("flags")[i].alias(f"_v{i}") for i in range(len(rules))],
        *[F.col("flags")[len(rules) + i].alias(f"_c{i}") for i in range(len(rules))])
    return Evaluated(frame, rules, tuple(SERIES_KEYS), ORDER_COLUMN)
