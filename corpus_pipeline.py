"""From raw documents to token ids for training, in five filtering and coding stages.

Each stage takes the session, the documents that its predecessor kept and the data
folder, and returns documents again; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwatch.llm import decontaminate, line_dedup, near_dedup, piece_codec, quality
from flipwatch.llm.jobs import default_piece_model
from flipwatch.llm.tables import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the rated ones show to be poor."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out lines that ten or more documents share."""
    # The operator adds columns of its own, so those of the documents travel in one.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    lines = line_dedup.drop_shared_lines(docs.select("doc_id", "text", row), min_docs=10)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return lines.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_each(docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every remaining document."""
    coded = piece_codec.round_trip(docs, default_piece_model())
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", (F.col("library_agrees")).alias("checked"))


STAGES = [
    ("quality", good_documents),
    ("shared lines", own_lines),
    ("near-duplicates", distinct_documents),
    ("benchmarks", unseen_by_benchmarks),
    ("pieces", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it.

    Null and empty texts pass every filter unless the quality ratings speak against them, and end
    as the end id alone.  An empty table gives an empty one, and further columns stay until the last stage.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
