"""Language of whole texts, from a bidirectional gated recurrent network over bytes.

The network labels every byte; a document's probabilities are the mean over its
letters.  It is trained here by backpropagation through time on short stretches of a
bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwatch.llm.batches import map_texts

STRETCH = 64  # bytes that the network reads at once
LANES = 4096  # stretches read side by side
UNKNOWN = "und"
IS_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 128 for b in range(256)])
LETTERS = re.compile(r"[^\W\d_]+")
SCHEMA = "doc_id long, lang_pred string, score double"


@dataclass
class ByteTagger:
    """Weights of the network; index 0 reads forwards and 1 backwards."""

    languages: list[str]
    inputs: list[np.ndarray]  # (3H, 256): what each byte adds to the gates
    states: list[np.ndarray]  # (3H, H): what the last state adds
    outputs: list[np.ndarray]  # (languages, H)
    bias: np.ndarray  # (languages, 1)

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, *self.outputs, self.bias]


def new_tagger(languages: list[str], hidden: int, rng: np.random.Generator) -> ByteTagger:
    def draw(*shape):
        return (rng.standard_normal(shape) * 0.3).astype("f4")

    return ByteTagger(languages, [draw(3 * hidden, 256) for _ in "fb"], [draw(3 * hidden, hidden) for _ in "fb"],
                      [draw(len(languages), hidden) for _ in "fb"], np.zeros((len(languages), 1), "f4"))


def _sigmoid(x):
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def read(codes: np.ndarray, inputs: np.ndarray, states: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (steps, H, lanes) after each step over ``codes`` (steps, lanes)."""
    hidden = states.shape[1]
    h = np.zeros((hidden, codes.shape[1]), "f4")
    out = np.empty((len(codes), *h.shape), "f4")
    for t, row in enumerate(codes):
        x = np.take(inputs, row, axis=1)
        s = states @ h
        x[:2 * hidden] += s[:2 * hidden]
        gates = _sigmoid(x[:2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        new = np.tanh(x[2 * hidden:] + reset * s[2 * hidden:])
        if trace is not None:
            trace.append((h, update, reset, new, s[2 * hidden:]))
        h = new + update * (h - new)
        out[t] = h
    return out


def label(net: ByteTagger, codes: np.ndarray, traces: tuple[list, list] | None = None):
    """Probabilities (steps, languages, lanes) and the states of both directions."""
    both = [read(codes[::step], net.inputs[i], net.states[i], traces and traces[i])[::step] for i, step in enumerate((1, -1))]
    p = net.outputs[0] @ both[0] + net.outputs[1] @ both[1] + net.bias
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p, both


def gradients(net: ByteTagger, codes: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over letters, in the order of ``weights()``."""
    traces: tuple[list, list] = ([], [])
    p, both = label(net, codes, traces)
    weight = IS_LETTER[codes][:, None, :] / max(1, IS_LETTER[codes].sum())
    error = ((p - np.eye(len(net.languages), dtype="f4")[answers].T[None]) * weight).astype("f4")
    d_inputs, d_states, d_outputs = [], [], []
    for i, step in enumerate((1, -1)):
        table, states = np.zeros_like(net.inputs[i]), net.states[i]
        d_u, hidden, d_h = np.zeros_like(states), states.shape[1], 0
        d_outputs.append(np.einsum("tcl,thl->ch", error, both[i]))
        from_output = np.einsum("ch,tcl->thl", net.outputs[i], error)[::step]
        for t in range(len(codes) - 1, -1, -1):
            last, update, reset, new, s = traces[i][t]
            d_h = d_h + from_output[t]
            d_new = d_h * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([d_h * (last - new) * update * (1 - update), d_new * s * reset * (1 - reset), d_new])
            flat = np.eye(256, dtype="f4")[codes[::step][t]]
            table += d_gates @ flat
            d_gates[2 * hidden:] *= reset
            d_u += d_gates @ last.T
            d_h = d_h * update + states.T @ d_gates
        d_inputs.append(table)
        d_states.append(d_u)
    return [*d_inputs, *d_states, *d_outputs, error.sum(axis=(0, 2))[:, None]]


def fit(codes: np.ndarray, answers: np.ndarray, languages: list[str], hidden: int = 8, rounds: int = 300,
        lanes: int = 256, rate: float = 0.02, seed: int = 7) -> ByteTagger:
    """Train on stretches (n, STRETCH) with the index of their language, by Adam."""
    rng = np.random.default_rng(seed)
    net = new_tagger(languages, hidden, rng)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for k in range(1, rounds + 1):
        pick = rng.integers(0, len(codes), lanes)
        for w, g, (m, v) in zip(net.weights(), gradients(net, codes[pick].T, answers[pick]), moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - k / (rounds + 1)) * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-7)
    return net


def stretches(data: bytes) -> np.ndarray:
    """A text's bytes in rows of STRETCH, the last one filled with zeros."""
    rows = -(-len(data) // STRETCH)
    return np.frombuffer(data.ljust(rows * STRETCH, b"\0"), "u1").reshape(rows, STRETCH)


def has_letter(text: str) -> bool:
    return any(c.isalpha() for m in LETTERS.finditer(text) for c in m.group())


def predict(net: ByteTagger, texts: list[str]) -> tuple[list[str], list[float]]:
    """Language and its pooled probability; ``und`` and 0 for texts without a letter."""
    parts = [stretches(t.encode("utf-8", "replace")) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    total = np.zeros((len(texts), len(net.languages)))
    codes = np.concatenate(parts) if parts else np.empty((0, STRETCH), "u1")
    for i in range(0, len(codes), LANES):
        part = np.ascontiguousarray(codes[i:i + LANES].T)
        p, _ = label(net, part)
        p *= IS_LETTER[part][:, None, :]
        sums = p.sum(axis=0)
        for c in range(len(net.languages)):
            total[:, c] += np.bincount(owner[i:i + LANES], sums[c], len(texts))
    known = np.array([has_letter(t) for t in texts]) & (total.sum(axis=1) > 0)
    mean = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    best = mean.argmax(axis=1)
    return ([net.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
            [float(min(1.0, mean[i, b])) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))])


def train(labelled: DataFrame, max_docs: int = 4000, per_doc: int = 6) -> ByteTagger | None:
    """A network for the languages of ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``max_docs`` documents, shared evenly among the languages and chosen by a
    hash of their ids, give ``per_doc`` evenly spaced stretches each.  Null languages
    and texts are left out; None if nothing remains.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, max_docs / len(counts) / n)])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    length = F.octet_length("text")
    data = F.encode("text", "UTF-8")
    starts = [(F.greatest(F.octet_length("text") - STRETCH, F.lit(0)) * i / per_doc).cast("int") + 1 for i in range(per_doc)]
    picked = usable.where(chance < share[F.col("lang")]).select(
        "lang", F.explode(F.array(*[F.substr(data, at, F.lit(STRETCH)) for at in starts])).alias("data"))
    rows: pd.DataFrame = picked.toArrow().to_pandas()
    rows = rows[rows["data"].str.len() > 0]
    if not len(rows):
        return None
    languages = sorted(rows["lang"].unique())
    codes = np.concatenate([stretches(bytes(d)) for d in rows["data"]])
    return fit(codes, rows["lang"].map(languages.index).to_numpy(), languages)


def identify(docs: DataFrame, net: ByteTagger | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text; all ``und`` without a network."""
    def make():
        def apply(texts):
            names, scores = predict(net, texts) if net else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            return {"lang_pred": names, "score": scores}

        return apply

    return map_texts(docs, make, SCHEMA)
