"""What the operators share: whole texts, folds by id, hash samples, written stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import job_dir
from rillet.sources.tables import table_path

#: White space as the operators define it, for regular expressions and for ``translate``.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def fold(key: str | Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a row: CRC-32 of its id as text (a null id as empty text)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def hash_sample(df: DataFrame, key: str, rows: int, total: int, seed: int = 0) -> DataFrame:
    """About ``rows`` of the ``total`` rows, the same ones in every run, by a hash of ``key``.

    Only for fitting a model on a bounded number of rows.
    """
    if total <= rows:
        return df
    buckets = 1 << 40
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) < int(buckets * (rows / total)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = job_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
