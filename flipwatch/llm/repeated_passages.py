"""Passages that repeat across documents, found by parsing texts relative to earlier ones.

The reference of the parse is the corpus itself.  Every window of consecutive words has an
anchor, the least hash among its runs of about half a window, so equal windows have equal
anchors wherever they stand.  The first place of each anchor is indexed, in blocks spread
over the cluster, and every document meets all blocks that hold one of its anchors.  It is
then parsed greedily: a factor goes on as long as the next anchor continues the same place
of the reference.  The runs behind anchors overlap, so a factor is equal word for word.

Factors as long as a window are repeated passages.  Windows that reach over the ends of
factors may be found elsewhere in the corpus; they are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.llm.dart_minhash import mix
from flipwatch.llm.tables import stored
from flipwatch.session import ship_package

SPACE = r"[\x20\x09-\x0D]+"
DOCUMENT = ["doc_id", "version"]
# Up to this many ids (about 32 bytes each) are sent to every executor to pick the texts whose
# windows are compared; beyond it the texts are shuffled.
BROADCAST_IDS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text, unchanged; only ASCII white space parts them."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def over_runs(values: np.ndarray, length: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every run of ``length`` values, from runs that double in length and overlap at last."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = join(values[:len(values) - step], values[step:])
        size += step
    return values


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    return over_runs(words, length, lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b))


def anchor_length(window: int) -> int:
    """Words behind an anchor: enough for neighbouring anchors to touch."""
    return window // 2 + 1


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and the hashes from which they were chosen."""
    runs = hash_runs(words, anchor_length(window))
    return over_runs(runs, window - anchor_length(window) + 1, np.minimum), runs


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    lists = batch.column("words")
    values, ends = lists.values.to_numpy().view("u8"), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _rows(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row for each value found in a text, with the id of the text."""
    owners = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
    columns = [np.concatenate(c).astype("i8") for c in zip(*found)]
    return pa.RecordBatch.from_arrays([*batch.select(DOCUMENT).take(owners).columns, *map(pa.array, columns)], [*DOCUMENT, *names])


def hashed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (which tells texts apart that share an id) and ``words``, the hashes of all words."""
    return docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """Every anchor of every text: ``anchor``, its place ``at``, and the ``first`` and ``last`` window that it stands for."""
    reach = window - anchor_length(window) + 1

    def of_text(words: np.ndarray) -> tuple[np.ndarray, ...]:
        if len(words) < window:
            return (np.zeros(0, "i8"),) * 4
        least, runs = window_anchors(words, window)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.concatenate([first[1:], [len(least)]]) - 1
        at = first + np.lib.stride_tricks.sliding_window_view(runs, reach)[first].argmin(axis=1)
        return least[first].view("i8"), at, first, last

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield _rows(batch, [of_text(t) for t in _texts(batch)], ["anchor", "at", "first", "last"])

    return hashed_texts(docs).mapInArrow(run, "doc_id long, version long, anchor long, at long, first long, last long")


def parse(hits: DataFrame, window: int) -> DataFrame:
    """``hits`` (anchors with their first place ``ref``) with the factor ``begin`` to ``end`` they belong to.

    Both are null where the factor is too short or stands in the reference's own place.
    """
    text = Window.partitionBy(*DOCUMENT)
    in_order = text.orderBy("at", "first")
    source = F.struct("ref.doc_id", "ref.version", F.col("at") - F.col("ref.at"))
    goes_on = (F.lag(source).over(in_order) == source) & (F.col("at") - F.lag("at").over(in_order) <= anchor_length(window))
    factors = hits.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("factor", F.sum("new").over(in_order))
    factor = Window.partitionBy(*DOCUMENT, "factor")
    begin, end = F.min("at").over(factor), F.max("at").over(factor) + anchor_length(window)
    factors = factors.withColumns({"begin": begin, "end": end})
    long_enough = (F.col("ref.doc_id") < F.col("doc_id")) & (F.col("end") - F.col("begin") >= window)
    return factors.withColumns({c: F.when(long_enough, F.col(c)) for c in ("begin", "end")}).drop("new", "factor")


def compare_windows(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Windows with one of the ``wanted`` anchors of their text that also stand in a document of smaller id."""
    texts = wanted.groupBy(*DOCUMENT).agg(F.collect_set("anchor").alias("anchors"))
    texts = stored(texts, "passages")
    ids = texts.select("doc_id").distinct()
    picked = docs.join(F.broadcast(ids) if texts.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    both = hashed_texts(picked).dropDuplicates(DOCUMENT).join(texts, DOCUMENT)

    def of_text(words: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        least = window_anchors(words, window)[0].view("i8")
        at = np.flatnonzero(np.isin(least, chosen))
        return least[at], hash_runs(words, window).view("i8")[at], at

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                chosen = (c.values.to_numpy() for c in batch.column("anchors"))
                yield _rows(batch, [of_text(t, c) for t, c in zip(_texts(batch), chosen)], ["anchor", "whole", "at"])

    windows = stored(both.mapInArrow(run, "doc_id long, version long, anchor long, whole long, at long"), "passages")
    same = ["anchor", "whole"]
    repeated = windows.groupBy(*same).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    return windows.join(stored(repeated, "passages"), same).where("doc_id > earliest").select(*DOCUMENT, "at")


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Spans of words (``begin`` to ``end``, from 0) whose windows all stand in documents of smaller id.

    ``docs`` needs ``doc_id`` and ``text``.  Spans of a text may overlap.  Rows that repeat an
    id count as one document; rows without an id, texts shorter than a window and empty
    tables have no spans.
    """
    ship_package(docs.sparkSession)
    found = stored(anchors(docs, window), "passages")
    index = found.groupBy("anchor").agg(F.min(F.struct(*DOCUMENT, "at")).alias("ref"), F.max("doc_id").alias("latest"))
    index = stored(index.where("ref.doc_id < latest").select("anchor", "ref"), "passages")
    parsed = stored(parse(found.join(index, "anchor"), window), "passages")
    # A window inside a factor needs no comparison.  The first document that has a window has it
    # in no factor, so the windows that are left are enough to tell which of them are repeated.
    left = parsed.where(f"begin IS NULL OR first < begin OR last + {window} > end")
    unsure = left.where("ref.doc_id < doc_id").select("anchor").distinct()
    singles = compare_windows(docs, left.join(unsure, "anchor", "left_semi"), window)
    factors = parsed.where("begin IS NOT NULL").select(*DOCUMENT, "begin", "end").distinct()
    return factors.union(singles.select(*DOCUMENT, F.col("at").alias("begin"), (F.col("at") + window).alias("end")))


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words of passages that stand in a document of smaller id.

    Each word goes that is covered by a window of ``window`` words found there.  ``text``
    becomes the words that stay, joined by one space; ``n_words`` and ``n_removed`` are
    added and replace input columns of these names.  A null text stays null and has no words.
    """
    so_far = Window.partitionBy(*DOCUMENT).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = repeated_spans(docs, window).withColumn("before", F.coalesce(F.max("end").over(so_far), F.lit(0)))
    between = F.when(F.col("begin") > F.col("before"), F.struct(F.col("before").alias("start"), (F.col("begin") - F.col("before")).alias("n")))
    runs = spans.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(between)).alias("runs"), F.max("end").alias("last"))
    rest = F.struct(F.col("last").alias("start"), (F.lit(2**31 - 2) - F.col("last")).alias("n"))
    keep = runs.select(*DOCUMENT, F.concat("runs", F.array(rest)).cast("array<struct<start: int, n: int>>").alias("keep"))

    docs = docs.drop("n_words", "n_removed")
    left, right = docs.alias("left"), keep.alias("right")
    same = (F.col("left.doc_id") == F.col("right.doc_id")) & (F.xxhash64("left.text") == F.col("right.version"))
    words = words_of(F.col("left.text"))
    kept = F.when(F.col("right.keep").isNull(), words).otherwise(F.flatten(F.transform("right.keep", lambda r: F.slice(words, r["start"] + 1, r["n"]))))
    text = F.when(F.col("left.text").isNotNull(), F.array_join(kept, " "))
    return left.join(right, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"left.`{c}`") for c in docs.columns],
        F.size(words).cast("long").alias("n_words"), (F.size(words) - F.size(kept)).cast("long").alias("n_removed"))
