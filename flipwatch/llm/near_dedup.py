"""Near-duplicate documents: dart signatures, banded buckets and exact checks.

Texts are weighted sets of five-word shingles.  Copies of one text are represented once.
Documents that share a band of their signatures meet in a bucket.  Members of a small
bucket are all compared exactly; those of a large one first with central documents, which
link most groups without comparing all of their pairs.  Where members of a large bucket
are still in several classes, those that share one of their rarest shingles are compared,
which misses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.llm.components import components
from flipwatch.llm.dart_minhash import mix, signatures
from flipwatch.llm.tables import stored
from flipwatch.session import ship_package

WORDS = 5  # words in a shingle
BANDS, ROWS = 48, 8  # a pair of similarity 0.8 shares a band with probability 0.9998
FEW = 8  # documents of a bucket that are all compared with each other
SLICE_WORDS = 100_000
# Up to this many ids (about 16 bytes each) are sent to every executor to pick the texts to
# compare; beyond it the texts are shuffled.
BROADCAST_IDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text, in order; marks and white space don't count."""
    return F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of one text and how often each occurs; a short text is one shingle."""
    words = words.view("u8")
    n = max(1, len(words) - WORDS + 1) if len(words) else 0
    out = np.zeros(n, "u8")
    for k in range(min(WORDS, len(words))):
        out = mix(out + words[k:k + n])
    return np.unique(out, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingled texts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return shared / max(1, a[1].sum() + b[1].sum() - shared)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _band_hashes(texts: list[np.ndarray]) -> np.ndarray:
    sets = [shingles(t) for t in texts]
    owners = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
    kept = signatures(owners, np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets]).astype(float), len(sets), BANDS * ROWS)
    rows = kept.reshape(len(sets), BANDS, ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype="u8"), rows.shape[:2])
    for k in range(ROWS):
        out = mix(out + rows[:, :, k])
    return out.view("i8")


def bands(docs: DataFrame) -> DataFrame:
    """``doc_id``, two hashes of the words and ``bands``; texts without words are absent."""
    ship_package(docs.sparkSession)
    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("words")).select(
        "doc_id", F.xxhash64("words").alias("k1"), F.xxhash64("words", F.lit("second")).alias("k2"), "words")

    def run(batches):
        for batch in batches:
            texts, start = list(_lists(batch.column("words"))), 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= SLICE_WORDS:
                    size += len(texts[stop])
                    stop += 1
                full = [i for i in range(start, stop) if len(texts[i])]
                if full:
                    found = _band_hashes([texts[i] for i in full])
                    part = batch.select(["doc_id", "k1", "k2"]).take(pa.array(full))
                    lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, BANDS, dtype="i4"), found.reshape(-1))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], ["doc_id", "k1", "k2", "bands"])
                start = stop

    return hashed.mapInArrow(run, "doc_id long, k1 long, k2 long, bands array<long>")


def buckets(members: DataFrame) -> DataFrame:
    """Rows of ``members`` (``band``, ``a``) that share their band, with the number ``n`` that do."""
    sizes = stored(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    return members.join(sizes, "band")


def candidates(met: DataFrame) -> DataFrame:
    """Pairs of documents (``a`` < ``b``) to compare first, from their buckets.

    A document meets all others of a small bucket.  In a larger one it meets the most
    central document, the one that shares most bands with others, and again in the
    smaller bucket of those that also share its next large band.  So pairs grow with the
    number of documents, however many of them are alike.
    """
    follow = F.lead("band").over(Window.partitionBy("a").orderBy("band"))
    finer = met.where(F.col("n") > FEW).select("a", "band", follow.alias("next")).where("next IS NOT NULL")
    every = met.select("band", "a", "n").union(
        buckets(finer.select("a", F.xxhash64("band", "next").alias("band"))).select("band", "a", "n"))
    ranked = stored(every.join(met.groupBy("a").agg(F.sum("n").alias("shared")), "a"), "buckets")

    large = ranked.where(F.col("n") > FEW)
    central = stored(large.groupBy("band").agg(F.max(F.struct("shared", "a"))["a"].alias("b")), "hubs")
    small = ranked.where(F.col("n") <= FEW).groupBy("band").agg(F.sort_array(F.collect_list("a")).alias("all"))
    each = F.expr("flatten(transform(all, (x, i) -> transform(slice(all, i + 2, size(all)), y -> struct(x AS a, y AS b))))")
    return (
        large.join(central, "band").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .union(small.select(F.inline(each))).distinct()
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts have at least the wanted similarity."""
    def side(name):
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    both = pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", word_hashes(F.col("text_a")).alias("words_a"), word_hashes(F.col("text_b")).alias("words_b"))

    def run(batches):
        for batch in batches:
            alike = [similarity(shingles(x), shingles(y)) >= threshold
                     for x, y in zip(_lists(batch.column("words_a")), _lists(batch.column("words_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The shingles of each text (``a``) of which it shares at least one with every similar text.

    The shingles of a text are ordered from rare to common among all ``texts``, repeated
    ones numbered.  Two similar texts have so many in common that one is among the first
    ``size - ceil(threshold * size) + 1`` of both.  Columns: ``a``, ``size``, ``class``,
    ``shingle`` and its place ``at``, from 0.
    """
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [shingles(words) for words in _lists(batch.column("words"))]
            each = [np.concatenate([[0], np.cumsum(n)]) for _, n in sets]
            # The k-th copy of a shingle is a shingle of its own.
            copies = [np.repeat(s, n) + np.arange(e[-1], dtype="u8") - np.repeat(e[:-1], n).astype("u8") for (s, n), e in zip(sets, each)]
            owners = pa.array(np.repeat(np.arange(len(sets)), list(map(len, copies))))
            sizes = np.repeat(list(map(len, copies)), list(map(len, copies)))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["a", "class"]).take(owners).columns, pa.array(sizes), pa.array(mix(np.concatenate(copies)).view("i8"))],
                ["a", "class", "size", "shingle"])

    hashed = texts.select("a", "class", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    found = stored(hashed.mapInArrow(run, "a long, class long, size long, shingle long"), "shingles")
    # One that a single class has links nothing new, but still takes its place among the rare.
    uses = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), (F.min("class") != F.max("class")).alias("links"))
    place = F.row_number().over(Window.partitionBy("a").orderBy("uses", "shingle")) - 1
    first = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9)
    return found.join(uses, "shingle").withColumn("at", place).where(F.col("links") & (F.col("at") <= first)).drop("uses", "links")


def linked_classes(met: DataFrame, links: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The components of ``links`` and of all further links within large buckets.

    Only texts of buckets whose members are in several classes are looked at again.  Those
    of different classes are compared if they share a rare shingle, and if what follows it
    in both leaves room for enough others.
    """
    classes = stored(components(links), "classes")
    placed = met.where(F.col("n") > FEW).join(classes, met["a"] == classes["node"], "left").select(
        "band", "a", F.coalesce("component", "a").alias("class"))
    placed = stored(placed, "unfinished")
    split = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("band")
    rest = stored(placed.join(split, "band", "left_semi").select("a", "class").distinct(), "unfinished")
    rare = stored(rare_shingles(texts.join(rest, texts["doc_id"] == rest["a"]), threshold), "shingles")
    pairs = rare.alias("x").join(rare.alias("y"), F.expr(
        "x.shingle = y.shingle AND x.class < y.class AND least(x.size - x.at, y.size - y.at)"
        f" >= {threshold / (1 + threshold)!r}D * (x.size + y.size) - 1e-6D"))
    pairs = stored(pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct(), "pairs")
    found = similar_pairs(pairs, texts, threshold)
    return stored(components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)), "classes")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to.

    ``docs`` needs ``doc_id`` and ``text``.  Documents are linked from a weighted Jaccard
    similarity of ``threshold``, and linked documents share a class.  Columns: ``doc_id``,
    ``class_id`` (the least id of the class) and ``kept`` (true for that document).  Texts
    without words, null ones included, are classes of their own; a repeated id gives one row.
    """
    signed = stored(bands(docs), "signatures")
    same = stored(signed.groupBy("k1", "k2").agg(F.min("doc_id").alias("first")), "same-texts")
    firsts = signed.join(same, (signed["doc_id"] == same["first"]) & (signed["k1"] == same["k1"]) & (signed["k2"] == same["k2"]), "left_semi")
    members = firsts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    met = stored(buckets(members), "buckets")
    pairs = stored(candidates(met), "pairs")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pairs")
    if involved.count() <= BROADCAST_IDS:
        involved = F.broadcast(involved)
    texts = stored(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-texts")
    classes = linked_classes(met, similar_pairs(pairs, texts, threshold), texts, threshold)
    first_class = same.join(classes, same["first"] == classes["node"], "left").select("k1", "k2", F.coalesce("component", "first").alias("class_id"))
    found = signed.join(stored(first_class, "classes"), ["k1", "k2"]).select("doc_id", "class_id")
    return (
        docs.select("doc_id").join(found, "doc_id", "left")
        .groupBy("doc_id").agg(F.coalesce(F.min("class_id"), F.col("doc_id")).alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def keep_one_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with only the document of least id from each class."""
    copies = near_duplicates(docs, threshold).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
