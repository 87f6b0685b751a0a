"""Running caller-written functions over tables: scalar, table, aggregate,
table-aggregate and per-window reduce functions.

Spark's Python function paths move data to Python workers in Arrow batches.
Scalar and table functions work row by row inside a partition, so they scale
like any projection.  Grouped Python functions are different: Spark hands a
whole group to one worker and does no map-side combining for them.  To keep a
hot key from landing in one task, the grouped paths here run in two levels:

1. the group is cut into pieces (contiguous ranges of an order column, or the
   input partition a row was read in) and the caller's function summarises
   each piece;
2. the summaries of one group - a handful of rows per piece - are combined.

This is exact when the caller's function can be applied to its own partial
results: an associative reduce, an accumulator with a merge, a top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any, Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_buckets

_PIECE = "__piece"
_BUCKET = "__rng_bucket"


# ---------------------------------------------------------------- scalar


def register_scalar(spark: SparkSession, name: str, fn: Callable[[Any], Any],
                    return_type: str):
    """Register a per-value Python function as a vectorised (Arrow) SQL function.

    ``fn`` maps one value to one value; it is applied to each Arrow batch as a
    pandas Series.  Nulls are passed through without calling ``fn``.
    """
    def batch(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v)
                          else fn(v)).astype("object")

    udf = pandas_udf(batch, return_type)
    spark.udf.register(name, udf)
    return udf


# ---------------------------------------------------------------- table functions


def register_table_function(spark: SparkSession, name: str, cls: type) -> None:
    """Register a Python table function class (``eval`` yields rows) under ``name``.

    The class must carry its declared row type (``@udtf(returnType=...)``).
    After registration it can be used in SQL as ``LATERAL name(col)``.
    """
    spark.udtf.register(name, cls)


# ---------------------------------------------------------------- aggregate functions


@dataclass(frozen=True)
class Accumulator:
    """A caller's aggregate: summarise rows, merge summaries, read the result.

    ``accumulate(*columns) -> list`` summarises the argument columns of some
    rows (pandas Series); ``merge(summaries) -> list`` combines summaries given
    as a 2-D numpy array (one row per summary); ``value(summary)`` gives the
    result.  ``merge`` must accept its own output, as with any combiner.
    """

    accumulate: Callable[..., list]
    merge: Callable[[np.ndarray], list]
    value: Callable[[list], Any]
    summary_type: str = "bigint"


def register_aggregate(spark: SparkSession, name: str, acc: Accumulator,
                       return_type: str) -> tuple[str, str]:
    """Register ``<name>_partial(args...)`` and ``<name>(summary)`` as SQL aggregates.

    Call them from SQL in two levels so no Python worker sees a whole hot group::

        SELECT k, name(s) FROM (
          SELECT k, name_partial(a, b) AS s FROM t GROUP BY k, spark_partition_id())
        GROUP BY k
    """
    def partial(*cols: pd.Series) -> list:
        return list(acc.accumulate(*cols))

    def final(summaries: pd.Series) -> Any:
        return acc.value(list(acc.merge(np.stack(summaries.to_numpy()))))

    partial_udf = pandas_udf(partial, f"array<{acc.summary_type}>")
    final_udf = pandas_udf(final, return_type)
    spark.udf.register(f"{name}_partial", partial_udf)
    spark.udf.register(name, final_udf)
    return f"{name}_partial", name


# ---------------------------------------------------------------- grouped, two levels

_SLOT = "__slot"


def _piece_column(df: DataFrame, order_col: str | None,
                  rows_per_piece: int) -> tuple[DataFrame, str]:
    if order_col is None:
        return df.withColumn(_PIECE, F.spark_partition_id()), _PIECE
    bucketed, _ = range_buckets(df, order_col, rows_per_piece)
    return bucketed.withColumnRenamed(_BUCKET, _PIECE), _PIECE


def grouped_two_level(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                      schema: str | StructType, order_col: str | None = None,
                      rows_per_piece: int = DEFAULT_ROWS_PER_BUCKET,
                      slots: int | None = None) -> DataFrame:
    """Apply a re-appliable per-key function in two levels, many keys per Python call.

    ``fn(frame) -> frame`` receives rows of one or more keys and returns, per
    key, rows of ``schema`` (which must contain ``keys`` and the columns ``fn``
    reads).  Level one sees the rows of a piece - a contiguous range of
    ``order_col`` sorted by it, or one input partition - and level two the
    partial results of all pieces, in piece order.  Keys are spread over
    ``slots`` hash slots so one Python call handles many small keys, while a
    key larger than a piece is cut at piece boundaries.
    """
    pieces, piece = _piece_column(df, order_col, rows_per_piece)
    n_slots = slots or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    pieces = pieces.withColumn(_SLOT, F.pmod(F.hash(*keys), F.lit(n_slots)))
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    piece_schema = StructType(list(out_schema.fields) + [
        StructField(piece, IntegerType()), StructField(_SLOT, IntegerType())])

    def first_level(frame: pd.DataFrame) -> pd.DataFrame:
        tag, slot = int(frame[piece].iloc[0]), int(frame[_SLOT].iloc[0])
        if order_col is not None:
            frame = frame.sort_values(order_col, kind="stable")
        out = fn(frame.drop(columns=[piece, _SLOT])).copy()
        out[piece] = tag
        out[_SLOT] = slot
        return out

    def second_level(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(piece, kind="stable").drop(columns=[piece, _SLOT])
        return fn(frame)

    partial = pieces.groupBy(_SLOT, piece).applyInPandas(first_level, piece_schema)
    return partial.groupBy(_SLOT).applyInPandas(second_level, out_schema)


def process_windows(rows: DataFrame, window: list[str], order: list[str],
                    fn: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``fn(*window, rows)`` to every whole window and return the rows it gives.

    ``window`` names the columns that tell windows apart (the key and the
    bounds).  ``fn`` gets their values and an iterator over the other columns
    of all the window's rows, as tuples sorted by ``order``.  It is called once
    per window and need not work on parts of one.  Rows are read as ``fn``
    asks for them, so a worker never holds a whole window.
    """
    others = [c for c in rows.columns if c not in window]
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        given = (result for bounds, members in groupby(read, key=lambda row: row[:len(window)])
                 for result in fn(*bounds, (row[len(window):] for row in members)))
        while some := list(islice(given, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*some), fields)], schema=fields)

    return (rows.select(*window, *others).repartition(*window)
            .sortWithinPartitions(*window, *order).mapInArrow(call, schema))


def _key_of(values: tuple) -> tuple:
    return tuple((v is None or v != v, None if (v is None or v != v) else v) for v in values)


def reduce_rows(reduce_fn: Callable[[dict, dict], dict], keys: list[str], fields: list[str]
                ) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Turn a record reducer ``reduce_fn(a, b) -> record`` into a per-key frame function.

    Records are dicts of ``fields``; each key's rows are reduced in the order
    they have in the frame.  The result has one row per key.
    """
    def apply(frame: pd.DataFrame) -> pd.DataFrame:
        key_rows = list(frame[keys].astype("object").itertuples(index=False, name=None))
        records = frame[fields].astype("object").to_dict("records")
        merged: dict[tuple, tuple] = {}
        for k, rec in zip(key_rows, records):
            ident = _key_of(k)
            if ident in merged:
                merged[ident] = (k, reduce_fn(merged[ident][1], rec))
            else:
                merged[ident] = (k, rec)
        rows = [list(k) + [acc[f] for f in fields] for k, acc in merged.values()]
        return pd.DataFrame(rows, columns=keys + fields)

    return apply
