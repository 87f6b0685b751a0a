"""A seeded, distributed generated table: one row per sequence number.

Each column follows a rule - the sequence itself, a uniform integer in
``[low, high]``, or a choice from a list - computed from a hash of (seed,
column, sequence number).  The same seed gives the same table on any cluster
size, and every partition generates its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sequence:
    """The row's sequence number, from ``start``."""

    start: int = 1


@dataclass(frozen=True)
class UniformInt:
    """A uniform integer in ``[low, high]``."""

    low: int
    high: int


@dataclass(frozen=True)
class Choice:
    """One of ``values``, uniformly."""

    values: tuple


def _draw(seed: int, name: str, seq: Column, span: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), seq), F.lit(span))


def generated_table(spark: SparkSession, rows: int, columns: dict, seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """Generate ``rows`` rows with one column per ``name -> rule``."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions \
        else spark.range(0, rows)
    return base.select(*_columns(F.col("id"), columns, seed))


def generated_stream(spark: SparkSession, rows_per_batch: int, columns: dict,
                     seed: int = 42) -> DataFrame:
    """The same rows as an unbounded stream, ``rows_per_batch`` per micro-batch.

    Spark's ``rate-micro-batch`` source numbers its rows 0, 1, 2, ... across
    batches, so the stream yields exactly the rows of :func:`generated_table`
    in sequence order, whatever the trigger timing.
    """
    source = (spark.readStream.format("rate-micro-batch")
              .option("rowsPerBatch", str(rows_per_batch)).load())
    return source.select(*_columns(F.col("value"), columns, seed))


def _columns(seq: Column, columns: dict, seed: int) -> list[Column]:
    cols = []
    for name, rule in columns.items():
        if isinstance(rule, Sequence):
            cols.append((seq + F.lit(rule.start)).alias(name))
        elif isinstance(rule, UniformInt):
            span = rule.high - rule.low + 1
            cols.append((_draw(seed, name, seq, span) + F.lit(rule.low)).cast("int").alias(name))
        elif isinstance(rule, Choice):
            options = F.array(*[F.lit(v) for v in rule.values])
            pick = _draw(seed, name, seq, len(rule.values)).cast("int") + 1
            cols.append(F.element_at(options, pick).alias(name))
        else:
            raise TypeError(f"unknown column rule for {name}: {rule!r}")
    return cols
