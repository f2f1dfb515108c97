"""Exact top-k search over integer vectors with impact-ordered postings.

Vectors are indexed in blocks.  For every dimension a block lists its vectors by component.
An impact is what a component adds to a score, above the least that its dimension can add.
A query goes down in levels of impact, the same for all dimensions, so that it takes the strongest
segments first wherever they are, and tracks the best score that each vector can still reach.  It stops only when few vectors
can reach the current k-th score, and those are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.llm.tables import stored
from flipwatch.session import ship_package

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
# Levels of impact, as shares of the greatest, after which a query checks whether it may stop.
LEVELS = (0.5, 0.3, 0.15, 0.0)
FEW = 0.05  # share of a block's vectors worth scoring exactly
PACKED = "block int, width int, ids binary, vectors binary, postings binary"


def to_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if any component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(rows: DataFrame, per_block: int, with_postings: bool = False) -> tuple[DataFrame, int]:
    """Vectors of equal width in blocks of about ``per_block``, chosen by a hash of the id."""
    blocks = max(1, math.ceil(rows.count() / per_block))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        vectors = np.array(part["v"].tolist(), "i8")
        return pd.DataFrame({"block": [part["block"].iloc[0]], "width": [vectors.shape[1]],
                             "ids": [part["vec_id"].to_numpy("i8").tobytes()], "vectors": [vectors.tobytes()],
                             "postings": [postings(vectors).tobytes() if with_postings else None]})

    keyed = rows.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.size("v").alias("width"))
    return keyed.groupBy("block", "width").applyInPandas(pack, PACKED), blocks


def postings(vectors: np.ndarray) -> np.ndarray:
    """Per dimension, the places of the vectors from largest to smallest component."""
    return np.argsort(-vectors, axis=0, kind="stable").T.astype("i4")


class ImpactIndex:
    """One block of vectors with its postings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray):
        self.ids, self.vectors, self.order = ids, vectors, order.astype("i8")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def segment(self, d: int, weight: int, share: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Vectors and impacts of dimension ``d`` above a share of its range, and the best impact below."""
        rising = self.values[d][::-1]
        low, high = int(rising[0]), int(rising[-1])
        if weight > 0:
            edge = low + math.ceil((high - low) * share)
            n = len(rising) - int(np.searchsorted(rising, edge, "left"))
            return self.order[d, :n], self.values[d, :n] * weight, weight * (edge - 1)
        edge = high - math.ceil((high - low) * share)
        n = len(rising) - int(np.searchsorted(rising, edge, "right"))
        return self.order[d, n:], self.values[d, n:] * weight, weight * (edge + 1)

    def search(self, query: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, ties to the smaller id."""
        n = len(self.ids)
        ends = query * self.values[:, [0, -1]].T
        most, spans = ends.max(axis=0), np.abs(ends[0] - ends[1])
        possible = np.arange(n)
        for level in LEVELS:
            # What a vector can reach: its known impacts, and for the others the best one left.
            floor = level * spans.max()
            strong = (spans > floor) & (query != 0)
            reach, left = np.zeros(n, "i8"), int(most[~strong].sum())
            for d in np.flatnonzero(strong):
                at, impacts, below = self.segment(d, int(query[d]), floor / spans[d])
                reach[at] += impacts - below
                left += below
            reach += left
            top = np.argpartition(-reach, k)[:k + 1] if n > k + 1 else np.arange(n)
            sure = np.sort((self.vectors[top] @ query)[self.ids[top] != leave_out])[::-1]
            if len(sure) >= k:
                possible = np.flatnonzero(reach >= sure[k - 1])
            if len(possible) <= max(k + 1, FEW * n):
                break
        possible = possible[self.ids[possible] != leave_out]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` vectors of largest inner product, itself left out.

    Both tables need ``vec_id`` and ``v`` (array of long).  Null ids and vectors, and empty
    vectors, take no part; a repeated id counts once, with its greatest vector; only vectors of
    one width are compared.  Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    ship_package(vectors.sparkSession)

    def once(df):
        return df.where(F.col("vec_id").isNotNull() & (F.size("v") > 0)).groupBy("vec_id").agg(F.max("v").alias("v"))

    index, blocks = _packed(stored(once(vectors), "vectors"), BLOCK_VECTORS, with_postings=True)
    asked, _ = _packed(stored(once(queries), "vectors"), BLOCK_QUERIES)
    # Every block of queries visits every block of the index.
    visits = asked.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        out, width = [], int(part["width"].iloc[0])
        read = lambda data, *shape, kind="i8": np.frombuffer(data, kind).reshape(*shape)
        block = part.iloc[0]
        index = ImpactIndex(read(block["ids"], -1), read(block["vectors"], -1, width), read(block["postings"], width, -1, kind="i4"))
        for ids, rows in zip(part["query_ids"], part["queries"]):
            for query_id, query in zip(read(ids, -1), read(rows, -1, width)):
                found, scores = index.search(query, k, query_id)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    near = (
        stored(index, "vector-index").join(stored(visits, "vector-queries"), ["block", "width"])
        .withColumn("visit", F.xxhash64("query_ids")).groupBy("block", "width", "visit")
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
