"""Reading, storing and sampling tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwatch.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; any store that Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no recomputation of what came before.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(id_column: Column | str, folds: int) -> Column:
    """A fixed fold number per id: the CRC-32 of its decimal text, modulo ``folds``."""
    col = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.pmod(F.crc32(col.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(keys: DataFrame, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``max_rows`` rows, chosen by a hash of the id, so that reruns agree."""
    return keys.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
