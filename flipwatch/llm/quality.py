"""Text quality from graded ratings, by ordinal regression on hashed text.

One set of weights over hashed character groups gives each text a position on a scale,
and ordered thresholds cut that scale into grades (a cumulative-link model).  It yields
the expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwatch.llm.batches import map_texts
from flipwatch.llm.tables import bounded_sample

RAW_BITS, SHAPE_BITS, SHARE_STEPS = 13, 12, 20
SIZE = 2**RAW_BITS + 2**SHAPE_BITS + SHARE_STEPS + 1
# Letters and digits by kind; every other character stands for itself.
SHAPE = np.arange(256, dtype="u1")
SHAPE[ord("a"):ord("z") + 1] = SHAPE[128:] = ord("a")
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("0"):ord("9") + 1] = ord("0")
SCHEMA = "doc_id long, expected_grade double, tail_probability double"


def _grams(codes: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for every four neighbouring codes."""
    c = codes.astype("u4")
    return ((c[:-3] | c[1:-2] << 8 | c[2:-1] << 16 | c[3:] << 24) * np.uint32(2654435769)) >> np.uint32(32 - bits)


def hashed(text: str) -> list[tuple[np.ndarray, int]]:
    """Groups of feature numbers with the first number of each group's range.

    The groups are the raw characters, the outline of the text (runs of letters,
    digits and marks) and the share of distinct words.
    """
    data = np.frombuffer(b"\n\n" + text.encode("utf-8", "replace") + b"\n\n", "u1")
    outline = SHAPE[data]
    outline = outline[np.append(True, outline[1:] != outline[:-1])]
    words = text.split()
    share = np.array([int(SHARE_STEPS * len(set(words)) / max(1, len(words)))])
    groups = [(_grams(data, RAW_BITS), 0), (share, 2**RAW_BITS + 2**SHAPE_BITS)]
    return groups if len(outline) < 4 else [*groups, (_grams(outline, SHAPE_BITS), 2**RAW_BITS)]


@dataclass
class OrdinalModel:
    """Weights per hashed feature; ``cuts`` separate the ``grades`` in rising order."""

    grades: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def position(self, text: str) -> float:
        return float(sum(self.weights[first + ids].mean() for ids, first in hashed(text)))

    def reach(self, texts: list[str]) -> np.ndarray:
        """Per text, the probability of each grade but the lowest, or a better one."""
        s = np.array([self.position(t) for t in texts])
        return 1 / (1 + np.exp(self.cuts[None] - s[:, None]))


def fit(rows: np.ndarray, ids: np.ndarray, shares: np.ndarray, grades: np.ndarray, rounds: int = 200,
        rate: float = 0.3, penalty: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by Adam over sparse rows (row number, feature, share of its group)."""
    levels, y = np.unique(grades, return_inverse=True)
    above = np.arange(1, len(levels))[None] <= y[:, None]  # whether each cut is passed
    passed = np.clip(above.mean(axis=0), 0.01, 0.99)
    # The first cut and the logarithms of the gaps keep the cuts in order.
    first = -np.log(passed / (1 - passed))
    theta = np.concatenate([np.zeros(SIZE), first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def cuts():
        return theta[SIZE] + np.concatenate([[0], np.cumsum(np.exp(theta[SIZE + 1:]))])[:len(levels) - 1]

    for k in range(1, rounds + 1 if len(levels) > 1 else 1):
        s = np.bincount(rows, shares * theta[ids], len(y))
        reach = np.column_stack([np.ones(len(y)), 1 / (1 + np.exp(cuts()[None] - s[:, None])), np.zeros(len(y))])
        at = np.arange(len(y))
        upper, lower = reach[at, y], reach[at, y + 1]
        p = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / p, lower * (1 - lower) / p
        d_s = (d_upper - d_lower) / len(y)
        # A cut bounds the grades on both sides of it.
        d_cut = np.array([(d_lower[y == c].sum() - d_upper[y == c + 1].sum()) / len(y) for c in range(len(levels) - 1)])
        grad = np.concatenate([np.bincount(ids, shares * d_s[rows], SIZE) - penalty * theta[:SIZE], [d_cut.sum()],
                               np.exp(theta[SIZE + 1:]) * d_cut[::-1].cumsum()[::-1][1:]])
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad**2 - square)
        theta += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return OrdinalModel(levels.astype(float), theta[:SIZE].astype("f4"), cuts())


def train(docs: DataFrame, ratings: DataFrame, max_docs: int = 4000) -> OrdinalModel | None:
    """A model from at most ``max_docs`` rated documents, or None without ratings.

    ``ratings`` needs ``doc_id`` and ``quality``, any ordered numbers; null ratings are left
    out and an id rated twice counts with its best grade.
    """
    known = ratings.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = bounded_sample(known, max_docs)

    def sparse(text):
        ids, shares = [], []
        for group, first in hashed(text):
            u, n = np.unique(group, return_counts=True)
            ids.append(first + u.astype("i4"))
            shares.append(n / n.sum())
        return np.concatenate(ids), np.concatenate(shares)

    def make():
        def apply(texts):
            ids, shares = zip(*map(sparse, texts))
            return {"ids": [i.astype("i4") for i in ids], "shares": [s.astype("f4") for s in shares]}

        return apply

    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = (
        map_texts(sample, make, "doc_id long, ids array<int>, shares array<float>")
        .join(F.broadcast(picked), "doc_id").orderBy("doc_id").toArrow()
    )
    if not len(found):
        return None
    ids, shares = (found[c].combine_chunks() for c in ("ids", "shares"))
    rows = np.repeat(np.arange(len(found), dtype="i4"), ids.value_lengths().to_numpy())
    return fit(rows, ids.flatten().to_numpy(), shares.flatten().to_numpy(), found["quality"].to_numpy())


def grade(docs: DataFrame, model: OrdinalModel | None, wanted: float = 1) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tail_probability`` of reaching grade ``wanted``.

    Empty and null texts get the lowest grade and probability 0.  Without a model every
    document gets null for both.
    """
    def make():
        def apply(texts):
            if model is None:
                return {"expected_grade": [None] * len(texts), "tail_probability": [None] * len(texts)}
            reach, steps = model.reach(texts), np.diff(model.grades)
            empty = np.array([not t.strip() for t in texts])
            passed = np.column_stack([np.ones(len(texts)), reach, np.zeros(len(texts))])
            tail = passed[:, np.searchsorted(model.grades, wanted)]
            return {"expected_grade": np.where(empty, model.grades[0], model.grades[0] + reach @ steps).tolist(),
                    "tail_probability": np.where(empty, 0.0, tail).tolist()}

        return apply

    return map_texts(docs, make, SCHEMA)


def keep_good(docs: DataFrame, ratings: DataFrame, wanted: float = 1, min_probability: float = 0.5) -> DataFrame:
    """``docs`` without those unlikely to reach grade ``wanted``; all stay if nothing is rated."""
    grades = grade(docs, train(docs, ratings), wanted)
    poor = grades.where(F.col("tail_probability") < min_probability).select(F.col("doc_id").alias("poor_id")).distinct()
    return docs.join(poor, docs["doc_id"] == poor["poor_id"], "left_anti")
