"""Lines that many documents share: found by sorted hashes, returned as keep bitmaps.

Every line is reduced to a 128-bit hash of its key.  The hashes are range
partitioned and sorted by hash, document and position, so a line that a third
of all documents share is spread over many tasks, and each task streams over
the first occurrence of a line in a document.  What comes back per document is
a run-length compressed keep bitmap, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipwatch.llm.tables import stored

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUNS = "array<struct<start:int,n:int>>"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(ASCII_SPACE)), UPPER, UPPER.lower())


def _version(text: Column) -> Column:
    """Tells texts apart that wrongly share a document id."""
    return F.xxhash64(text)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines, the runs of lines to keep.

    ``docs`` needs ``doc_id`` and ``text``.  A line is dropped when its key has
    at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents; with ``keep_first`` the earliest document (by id, then
    position) keeps its first copy.  Rows that repeat a ``doc_id`` count as one
    document.  Returns ``doc_id``, ``version`` (hash of the text), ``keep``
    (runs of kept line positions, from 1) and ``n_dropped``.  Documents that
    keep all their lines are absent; an empty table gives an empty one.
    """
    lines = docs.select("doc_id", _version(F.col("text")).alias("version"), F.posexplode(lines_of(F.col("text"))))
    key = line_key(F.col("col"))
    hashed = (
        lines.where(F.length(key) >= min_chars)
        .select(F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit("second")).alias("h2"), "doc_id", "version",
                (F.col("pos") + 1).alias("pos"))
    )
    occurrences = stored(
        hashed.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "version", "pos")
        .groupBy("h1", "h2", "doc_id", "version").agg(F.min("pos").alias("first"), F.collect_list("pos").alias("at")),
        "line-hashes",
    )
    shared = (
        occurrences.groupBy("h1", "h2", "doc_id").agg(F.min("first").alias("first"))
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.min(F.struct("doc_id", "first")).alias("earliest"))
        .where(F.col("n_docs") >= min_docs)
    )
    # Read from its own table, so that Spark can split the rows of a very common line.
    hits = occurrences.join(stored(shared, "shared-lines"), ["h1", "h2"])
    if keep_first:
        is_first = F.col("doc_id").eqNullSafe(F.col("earliest.doc_id"))
        at = F.filter("at", lambda p: ~is_first | (p != F.col("earliest.first")))
    else:
        at = F.col("at")
    dropped = (
        hits.select("doc_id", "version", at.alias("at"))
        .groupBy("doc_id", "version").agg(F.array_sort(F.flatten(F.collect_list("at"))).alias("gone"))
        .where(F.size("gone") > 0)
    )
    before = "CASE WHEN i = 0 THEN 0 ELSE gone[i - 1] END"
    runs = F.expr(f"""
        filter(transform(sequence(0, size(gone)),
                         i -> named_struct('start', {before} + 1,
                                           'n', coalesce(get(gone, i), {2**31 - 1}) - {before} - 1)),
               r -> r.n > 0)""")
    return dropped.select("doc_id", "version", runs.cast(RUNS).alias("keep"), F.size("gone").alias("n_dropped"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the kept lines in ``text``, plus ``n_lines`` and ``n_dropped``.

    Input columns of these two names are replaced; all others stay.  A text
    that loses every line becomes empty; a null text stays null.
    """
    docs = docs.drop("n_lines", "n_dropped")
    left, right = docs.alias("left"), bitmaps.alias("right")
    same = F.col("left.doc_id").eqNullSafe(F.col("right.doc_id")) & (_version(F.col("left.text")) == F.col("right.version"))
    lines = lines_of(F.col("left.text"))
    kept = F.flatten(F.transform(F.col("right.keep"), lambda r: F.slice(lines, r["start"], r["n"])))
    text = F.when(F.col("right.keep").isNull(), F.col("left.text")).otherwise(F.array_join(kept, "\n"))
    return left.join(right, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"left.`{c}`") for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.col("right.n_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_docs, min_chars, keep_first))
