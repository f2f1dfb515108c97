"""The fold behind the streaming rules.

Structured Streaming rejects row-count windows on streams, so each series keeps its own
short history in state: for every rule, the last ``n - 1`` inputs and the last verdict.
Inputs (breach flags, values or record columns) come ready made from Spark as float64
rows, oldest first, with NaN for null.  New rows of many series are folded into their
histories at once with NumPy and give exactly the verdicts of the batch window functions.

Entries are tagged with the rule's identity including its threshold.  A rule restarted
with another threshold starts with an empty window and a false verdict, and the entry of
the old threshold stays for the day it returns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from flipwatch.rules import KOfNRule, MovingAverageRule, Rule, WindowPredicateRule

WINDOWS_AT_ONCE = 100_000  # handed to a user's predicate


def k_of_n(rule: KOfNRule, rows: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """At least ``k`` breaches in each window."""
    breaches = np.concatenate([[0.0], np.cumsum(rows[:, 0])])
    return breaches[at + 1] - breaches[np.maximum(at + 1 - rule.n, starts)] >= rule.k


def moving_average(rule: MovingAverageRule, rows: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The newest-first sum of ``n`` values, divided by ``n``, reaches the threshold.

    Places before the start of a series add 0.0; a NaN in the window gives false.
    """
    total = np.zeros(len(at))
    for back in range(rule.n):
        total = total + np.where(at - back >= starts, rows[np.maximum(at - back, 0), 0], 0.0)
    return total / float(rule.n) >= rule.threshold


def window_predicate(rule: WindowPredicateRule, rows: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The user's predicate, called for many windows at once."""
    out = np.zeros(len(at), dtype=bool)
    for i in range(0, len(at), WINDOWS_AT_ONCE):
        ends, first = at[i:i + WINDOWS_AT_ONCE], starts[i:i + WINDOWS_AT_ONCE]
        places = ends[:, None] - np.arange(rule.n)
        inside, places = places >= first[:, None], np.maximum(places, 0)
        windows = {c: np.where(inside, rows[places, j], np.nan) for j, c in enumerate(rule.columns)}
        out[i:i + WINDOWS_AT_ONCE] = rule.block_predicate(windows, np.minimum(ends - first + 1, rule.n))
    return out


# Each takes the rows of all series one after another, and for every window the row where its series
# starts and the row where it ends.
VERDICTS = {KOfNRule: k_of_n, MovingAverageRule: moving_average, WindowPredicateRule: window_predicate}
NO_ENTRY = ((), (), (), (), ())


def fold_series(rules: Sequence[Rule], inputs: Sequence[np.ndarray], entries: dict[str, tuple],
                series: np.ndarray | None = None) -> tuple[list[np.ndarray], list[np.ndarray], dict[str, tuple]]:
    """Fold new samples into the state of their series.

    ``inputs`` holds one array (samples x inputs) per rule.  ``series`` gives each sample's
    series as a number, in ascending order; without it, all are of one series.  ``entries``
    maps a rule's tag to ``(values, missing, series, sizes, exceeded)``: the histories one
    after another, the places of nulls in them, and for each series its number, the length
    of its history and its last verdict.  Returns verdicts and flips per rule, and all
    entries, those of rules no longer in force included.
    """
    verdicts, flips, kept = [], [], dict(entries)
    if series is None:
        series = np.zeros(len(inputs[0]), dtype="int64")
    first = np.diff(series, prepend=-1) != 0
    last = np.roll(first, -1)
    for rule, new in zip(rules, inputs):
        values, missing, known, sizes, exceeded = entries.get(rule.state_tag(), NO_ENTRY)
        history = np.array(values, dtype="float64")
        history[np.array(missing, dtype="int64")] = np.nan
        history = history.reshape(-1, new.shape[1])
        known = np.array(known, dtype="int64")
        owners = np.concatenate([np.repeat(known, np.array(sizes, dtype="int64")), series])
        order = np.argsort(owners, kind="stable")
        rows, owners = np.concatenate([history, new])[order], owners[order]
        at = np.flatnonzero(order >= len(history))
        verdict = VERDICTS[type(rule)](rule, rows, np.searchsorted(owners, series), at)
        known_now = np.union1d(known, series)
        state = np.zeros(known_now[-1] + 1 if len(known_now) else 0, dtype=bool)
        state[known] = np.array(exceeded, dtype=bool)
        before = np.concatenate([[False], verdict[:-1]])[:len(verdict)]
        before[first] = state[series[first]]
        state[series[last]] = verdict[last]
        verdicts.append(verdict)
        flips.append(verdict != before)
        tail = np.arange(len(rows)) > np.searchsorted(owners, owners, side="right") - rule.window
        left = rows[tail].reshape(-1)
        kept[rule.state_tag()] = (
            np.nan_to_num(left, nan=0.0, posinf=np.inf, neginf=-np.inf).tolist(), np.flatnonzero(np.isnan(left)).tolist(),
            known_now.tolist(), np.bincount(owners[tail], minlength=len(state))[known_now].tolist(), state[known_now].tolist())
    return verdicts, flips, kept
