"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and marks tell the parts apart in the new
order.  The work is a secondary sort: texts leave their row as pieces of bounded length,
keyed by document and place in the output.  Spark sorts them within partitions, and each
document then streams by, piece after piece, into a digest of the output.  Sorted once
more by their place in the original, the same pieces show that it can be restored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwatch.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORIGINAL_ORDER = {PREFIX: 1, MIDDLE: 2, SUFFIX: 3}
PIECE_CHARS = 65_536
PARTITION_CHARS = 32_000_000  # about how much text a task sorts
SCHEMA = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
          "output string, output_sha256 string, restored_sha256 string")


def cut_points(doc_id: int | None, n: int, plain_percent: int, spm_percent: int, seed: str) -> tuple[int, int, str]:
    """Ends of prefix and middle among ``n`` characters, and the form, drawn from the id alone."""
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (n + 1), b % (n + 1)))
    form = "plain" if c % 100 >= 100 - plain_percent else "spm" if d % 100 < spm_percent else "psm"
    return first, second, form


def output_parts(text: str, first: int, second: int, form: str) -> Sequence[str]:
    """The marks and parts of a text in the order of its form."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle
    return SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle


def _partition(key: tuple[bytes, tuple[int, int]]) -> int:
    """All pieces of a document go to one partition."""
    return int.from_bytes(key[0][:6], "big")


def _digest_output(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Stream documents in output order and send each piece on to its place in the original."""
    for document, group in groupby(pieces, key=lambda p: p[0][0]):
        digest, output, rows, part, last = sha256(), [], [], 1, 0
        for (_, (_, at)), value in group:
            if not at:
                rows.append(value)
            elif at != last:  # rows repeated in full send every piece again
                digest.update(value.encode())
                output.append(value)
                if rows[0][2] != "plain" and value in ORIGINAL_ORDER:
                    part = ORIGINAL_ORDER[value]
                else:
                    yield (document, (part, at)), value
                last = at
        yield (document, (0, 0)), (rows, "".join(output), digest.hexdigest())


def _digest_original(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Stream documents in their original order and return their rows."""
    for _, group in groupby(pieces, key=lambda p: p[0][0]):
        rows, output, output_digest = next(group)[1]
        digest = sha256()
        for _, value in group:
            digest.update(value.encode())
        for row in rows:
            yield *row, output, output_digest, digest.hexdigest()


def rearrange(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: str = "1") -> DataFrame:
    """Every text with its middle moved to the end, and proof that it can be restored.

    ``docs`` needs ``doc_id`` and ``text``.  ``plain_percent`` of the texts stay as they
    are, and so do empty texts and those that hold a mark already (``form`` is ``plain``).
    Of the others, ``spm_percent`` start with the suffix (``spm``), the rest with the prefix
    (``psm``).  Lengths count code points; those of the parts are null for plain texts.
    ``output`` is the new text, ``restored_sha256`` the digest of the original as rebuilt
    from it.  A null text counts as empty, and a null id as one without digits.  There is
    one row for each input row; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def pieces(row) -> Iterator[tuple]:
        doc_id, text = row[0], row[1] or ""
        first, second, form = cut_points(doc_id, len(text), plain_percent, spm_percent, seed)
        if not text or any(mark in text for mark in ORIGINAL_ORDER):
            form = "plain"
        plain = form == "plain"
        document, at = sha256(f"{doc_id}:{text}".encode()).digest(), 0
        yield (document, (0, 0)), (doc_id, len(text), form, None if plain else first, None if plain else second - first)
        for part in (text,) if plain else output_parts(text, first, second, form):
            for start in range(0, len(part), PIECE_CHARS):
                at += 1
                yield (document, (0, at)), part[start:start + PIECE_CHARS]

    keyed = docs.select("doc_id", "text").rdd.flatMap(pieces)
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(chars // PARTITION_CHARS, spark.sparkContext.defaultParallelism)

    def in_order(pairs):
        return pairs.repartitionAndSortWithinPartitions(partitions, _partition, keyfunc=itemgetter(0, 1))

    # The pieces are where they belong already, so the second sort moves none between partitions.
    rearranged = in_order(keyed).mapPartitions(_digest_output, preservesPartitioning=True)
    return spark.createDataFrame(in_order(rearranged).mapPartitions(_digest_original), SCHEMA, verifySchema=False)
