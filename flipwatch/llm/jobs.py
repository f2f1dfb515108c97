"""The corpus operators over whole stored tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwatch.llm import (
    chat, decontaminate, fill_in_middle, language_id, line_dedup, manifest, near_dedup, piece_codec, pseudonyms, quality,
    repeated_passages, toxicity, vector_search)
from flipwatch.llm.tables import fold_of, read_table

# The secret for pseudonyms; a trial key is used only where the session names none.
PSEUDONYM_KEY = "spark.flipwatch.pseudonymKey"


def personal_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY, "trial key, not secret")
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark text, with how much of it they hold."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue rendered once per participant, with training spans."""
    return chat.perspectives(read_table(spark, data_dir, "conversations"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many are shared by ten documents, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"), min_docs=10, min_chars=1)
    text = F.coalesce(F.col("text"), F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    net = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document and whether it would be kept."""
    docs = read_table(spark, data_dir, "documents")
    grades = quality.grade(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return grades.withColumn("kept", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True)))


def default_piece_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    coded = piece_codec.round_trip(read_table(spark, data_dir, "documents"), model_file or default_piece_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "library_agrees")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.to_integers(F.col("embedding")).alias("v"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words it has, how many stand in passages of earlier documents, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str, levels: int = manifest.LEVELS) -> DataFrame:
    """A digest and proof for every document, and whether a trial change of every third one is noticed.

    The trial lowers the capitals of the text, and the root is computed again from the changed digest.
    """
    docs = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", line_dedup.UPPER, line_dedup.UPPER.lower())

    def digest(text):
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(fold_of("doc_id", 3) == 0, digest(lowered)).alias("changed"))
    folded = manifest.fold(F.coalesce("changed", "leaf"), F.col("proof"))
    return manifest.prove(leaves, levels=levels).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut to train filling in a middle, with digests of the result and of the text restored from it."""
    return fill_in_middle.rearrange(read_table(spark, data_dir, "documents")).drop("output")
