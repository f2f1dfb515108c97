"""Toxicity of whole texts, from boosted trees over a few dense features.

The features measure how many words come from a lexicon of abusive words, how close
they stand to a second-person pronoun, and how a text uses capitals, punctuation and
disguised spelling.  The lexicon, the trees and the calibration are learned from a
bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwatch.llm.batches import map_texts
from flipwatch.llm.tables import bounded_sample

TOKEN = re.compile(r"[^\W_]+(?:[*@$!'’]+[^\W_]+)*")
# Letters that are often written as other characters, and those characters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", "'": "", "’": ""})
# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos ti tú tus usted ustedes vosotros".split())
NEAR = 5  # words between a pronoun and an abusive word
STEMS = (4, 5, 6, 7)  # letters by which inflected words are told
FEATURES = ("abusive", "abusive_log", "stems", "stems_log", "near_you", "disguised_abusive", "disguised", "capitals",
            "shouted", "exclaimed", "asked", "punctuation", "stretched", "words_log")
SCHEMA = "doc_id long, score double"
MEMORY_WORDS = 300_000
MIN_WEIGHT = 2.0  # least curvature of the loss on each side of a split


@dataclass
class Lexicon:
    """Whole words and word beginnings that mark abuse."""

    words: frozenset[str]
    stems: frozenset[str]
    seen: dict[str, int] = field(default_factory=dict, repr=False)

    def kind(self, word: str) -> int:
        """2 for a listed word, 1 for one with a listed beginning, else 0."""
        found = self.seen.get(word)
        if found is None:
            found = 2 if word in self.words else int(any(word[:n] in self.stems for n in STEMS))
            if len(self.seen) >= MEMORY_WORDS:
                self.seen.clear()
            self.seen[word] = found
        return found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """The values named in ``FEATURES``; all zero for a text without words."""
    tokens = TOKEN.findall(text)
    if not tokens:
        return [0.0] * len(FEATURES)
    n, size = len(tokens), len(text)
    words = TOKEN.findall(text.lower())
    kinds = list(map(lexicon.kind, words))
    disguised = abusive_disguised = 0
    for i, w in enumerate(words):
        if not w.isalpha() and any(map(str.isalpha, w)):
            disguised += 1
            if not kinds[i] and (k := lexicon.kind(w.translate(DISGUISES))):
                kinds[i] = k
                abusive_disguised += 1
    abusive, stems = kinds.count(2), kinds.count(1)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i, k in enumerate(kinds) if k) if abusive + stems else 0
    data = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    count = np.bincount(data, minlength=256)
    letters = max(1, count[65:91].sum() + count[97:123].sum() + count[128:].sum())
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    same = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] >= 97)
    return [abusive / n, np.log1p(abusive), stems / n, np.log1p(stems), near / n, abusive_disguised / n, disguised / n,
            count[65:91].sum() / letters, sum(map(str.isupper, tokens)) / n, count[33] / size, count[63] / size,
            marks / size, same.sum() / size, np.log1p(n)]


@dataclass
class Boosted:
    """Complete binary trees over binned features, and the isotonic calibration."""

    edges: list[np.ndarray]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # feature and bin per inner node, value per leaf
    start: float
    levels: np.ndarray
    calibrated: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(self.edges)], axis=1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        binned, rows = self.bins(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), int)
            while node[0] < len(feature):
                node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; the margin orders texts within a calibration step."""
        if not len(x):
            return np.empty(0)
        m = self.margin(x)
        return 0.999 * np.interp(m, self.levels, self.calibrated) + 0.001 / (1 + np.exp(-m))


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing fit of ``y`` over ``x``: its steps and their values."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # mean, weight, first x, last x
    for a, b in zip(x[order], y[order]):
        blocks.append([float(b), 1, a, a])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            mean, weight, _, last = blocks.pop()
            p = blocks[-1]
            p[0], p[1], p[3] = (p[0] * p[1] + mean * weight) / (p[1] + weight), p[1] + weight, last
    return np.array([v for b in blocks for v in b[2:]]), np.repeat([b[0] for b in blocks], 2)


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32) -> Boosted:
    """Trees for the logistic loss, on four fifths of the rows; the rest calibrate them."""
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[~held])) < 2 or len(set(y[held])) < 2:
        held = np.zeros(len(y), bool)
    edges = [np.unique(np.quantile(x[:, j][x[:, j] > 0] if (x[:, j] > 0).any() else x[:, j], np.linspace(0, 1, bins)[:-1])) for j in range(x.shape[1])]
    edges = [np.unique(np.append(e, 0.0)) for e in edges]
    rate_of_ones = np.clip(y.mean(), 0.01, 0.99)
    model = Boosted(edges, [], float(np.log(rate_of_ones / (1 - rate_of_ones))), np.zeros(1), np.zeros(1))
    b, target = model.bins(x[~held]), y[~held]
    margin, inner = np.full(len(target), model.start), 2**depth - 1
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = target - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, int), np.full(inner, bins + 2), np.zeros(len(g), int)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            best = 1e-6
            for j in range(b.shape[1]):
                gs, hs = (np.bincount(b[rows, j], w[rows], bins + 2).cumsum() for w in (g, h))
                if hs[-1] < 2 * MIN_WEIGHT:
                    continue
                gain = gs**2 / (hs + 1) + (gs[-1] - gs)**2 / (hs[-1] - hs + 1) - gs[-1]**2 / (hs[-1] + 1)
                gain[(hs < MIN_WEIGHT) | (hs[-1] - hs < MIN_WEIGHT)] = 0
                if gain.max() > best:
                    best, feature[k], cut[k] = gain.max(), j, gain.argmax()
            node[rows] = 2 * k + 1 + (b[rows, feature[k]] > cut[k])
        leaf = node - inner
        value = rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)
        model.trees.append((feature, cut, value))
        margin += value[leaf]
    use = held if held.any() else ~held
    model.levels, model.calibrated = isotonic(model.margin(x[use]), y[use])
    return model


def learn_lexicon(sample: DataFrame, max_entries: int = 1000, min_ratio: float = 8.0, min_evidence: float = 20.0) -> Lexicon:
    """Words and beginnings that are far more common in toxic than in other documents.

    ``sample`` needs ``text`` and ``toxic``.  The evidence for an entry, its number of toxic
    documents times the logarithm of the ratio, keeps chance finds among rare words out.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    # A leading mark tells beginnings from whole words.
    def beginnings(n):
        return F.transform(words, lambda w: F.concat(F.lit("^"), F.substring(w, 1, n)))

    terms = F.array_distinct(F.concat(words, *map(beginnings, STEMS)))
    toxic, clean = (max(1, r) for r in sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first())
    counts = (
        sample.select("toxic", F.explode(terms).alias("term")).where(F.length("term") >= min(STEMS))
        .groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    )
    ratio = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / clean)
    top = counts.where((ratio >= min_ratio) & (F.col("bad") * F.log(ratio) >= min_evidence)).orderBy(F.desc("bad"), "term").limit(max_entries).collect()
    return Lexicon(frozenset(r["term"] for r in top if r["term"][0] != "^"), frozenset(r["term"][1:] for r in top if r["term"][0] == "^"))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: Boosted

    def score(self, texts: list[str]) -> np.ndarray:
        return self.trees.predict(np.array([features(t, self.lexicon) for t in texts], float).reshape(-1, len(FEATURES)))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000) -> ToxicityModel | None:
    """A model from at most ``max_docs`` labelled documents, or None without labels.

    ``labels`` (``doc_id``, ``toxic``) must hold only rows that may be learned from; null
    labels are left out and repeated ids count once.  Half of the sample gives the
    lexicon and the other half the trees, so that the trees see the lexicon as new texts do.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = bounded_sample(known, max_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    half = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2))
    lexicon = learn_lexicon(sample.where(half == 0))

    def make():
        return lambda texts: {"f": [features(t, lexicon) for t in texts]}

    rows: pd.DataFrame = map_texts(sample.where(half == 1), make, "doc_id long, f array<double>").join(F.broadcast(picked), "doc_id").orderBy("doc_id").toArrow().to_pandas()
    if not len(rows):
        return None
    return ToxicityModel(lexicon, boost(np.array(rows["f"].tolist(), float), rows["toxic"].to_numpy(float)))


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; 0 without a model, null texts as empty ones."""
    def make():
        return lambda texts: {"score": model.score(texts) if model else np.zeros(len(texts))}

    return map_texts(docs, make, SCHEMA)
