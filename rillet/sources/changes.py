"""Database change logs: decoding the JSON change envelope, encoding rows into
it, snapshot-then-log capture and startup positions.

A change document is ``{"before", "after", "source": {"db", "table", "pos",
"ts_ms"}, "op", "ts_ms"}`` with ``op`` one of ``c`` (insert), ``u`` (update),
``d`` (delete) and ``r`` (a row read from a snapshot).  Documents that do not
parse are never fatal: they are routed to a quarantine with their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Row image of the captured hub table.
HUB_IMAGE = ("hub_id bigint, hub_name string, city string, address string, "
             "capacity int, updated_ms bigint")
HUB_COLUMNS = ["hub_id", "hub_name", "city", "address", "capacity", "updated_ms"]

def image_type(image_ddl: str) -> str:
    """``struct<...>`` type text of a row image given as column DDL."""
    fields = [part.strip().split(" ", 1) for part in image_ddl.split(",")]
    return "struct<" + ", ".join(f"{name}:{kind}" for name, kind in fields) + ">"


def is_json(text: Column) -> Column:
    """Whether ``text`` is one JSON value and nothing else; an object may not repeat a key."""
    # A parser stops at the end of the first value, so only text that fits into both brackets is complete.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull(), F.lit(False))


def _typed(raw: Column, fields: dict[str, str]) -> Column:
    """A struct of the text values of ``raw``; null where a value is not of its type."""
    return F.when(raw.isNotNull(), F.struct(*[raw[name].try_cast(kind).alias(name) for name, kind in fields.items()]))


def decode_changes(log: DataFrame, image_ddl: str = HUB_IMAGE, record_col: str = "record") -> DataFrame:
    """Parse every record; adds ``doc`` (the change document) and ``parsed`` (whether the record is JSON).

    A value that does not fit its column's type, such as a number with decimals in
    a whole-number column, is null; the rest of the document is kept.
    """
    image = dict(part.strip().split(" ", 1) for part in image_ddl.split(","))
    source = {"db": "string", "table": "string", "pos": "bigint", "ts_ms": "bigint"}
    text = lambda fields: "struct<" + ", ".join(f"{name}:string" for name in fields) + ">"
    schema = f"before {text(image)}, after {text(image)}, source {text(source)}, op string, ts_ms string"
    raw = F.from_json(F.col(record_col), schema, {"allowSingleQuotes": "false"})
    doc = F.struct(_typed(raw["before"], image).alias("before"), _typed(raw["after"], image).alias("after"),
                   _typed(raw["source"], source).alias("source"), raw["op"].alias("op"),
                   raw["ts_ms"].try_cast("bigint").alias("ts_ms"))
    return log.select("*", doc.alias("doc"), is_json(F.col(record_col)).alias("parsed"))


def quarantine(decoded: DataFrame, pos_col: str = "log_pos",
               record_col: str = "record") -> DataFrame:
    """Records that do not parse, with their log position."""
    return decoded.where(~F.col("parsed")).select(pos_col, record_col)


def is_table_change(db: str, table: str, ops: tuple[str, ...] = ("c", "u", "d")) -> Column:
    """Whether a decoded record is a change of one table."""
    source = F.col("doc.source")
    return F.col("parsed") & (source["db"] == db) & (source["table"] == table) & F.col("doc.op").isin(*ops)


def table_changes(decoded: DataFrame, db: str, table: str, pos_col: str = "log_pos",
                  ops: tuple[str, ...] = ("c", "u", "d")) -> DataFrame:
    """Parsed changes of one table, each log position once.

    Redeliveries repeat a position with the same record, so keeping one row per
    position (a partial aggregate) removes them however many copies arrive.
    """
    return decoded.where(is_table_change(db, table, ops)).dropDuplicates([pos_col])


def change_key(key: str) -> Column:
    """Primary key of a change: from the after image, else from the before image."""
    return F.coalesce(F.col(f"doc.after.{key}"), F.col(f"doc.before.{key}"))


def image_struct(df_cols: list[str], image_ddl: str = HUB_IMAGE) -> Column:
    """A struct column of the row-image columns, typed as the envelope declares."""
    types = dict(part.strip().split(" ", 1) for part in image_ddl.split(","))
    return F.struct(*[F.col(c).cast(types[c]).alias(c) for c in df_cols])


def encode_snapshot_rows(snapshot: DataFrame, db: str, table: str, columns: list[str],
                         pos_col: str = "snap_pos", image_ddl: str = HUB_IMAGE) -> Column:
    """JSON text of one ``op = 'r'`` change document per snapshot row.

    Null values are written as JSON null (not omitted) and text is kept as is.
    """
    doc = F.struct(
        F.lit(None).cast(image_type(image_ddl)).alias("before"),
        image_struct(columns, image_ddl).alias("after"),
        F.struct(F.lit(db).alias("db"), F.lit(table).alias("table"),
                 F.col(pos_col).cast("bigint").alias("pos"),
                 F.lit(None).cast("bigint").alias("ts_ms")).alias("source"),
        F.lit("r").alias("op"),
        F.lit(None).cast("bigint").alias("ts_ms"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def startup_filter(mode: str, value: int | None = None, pos_col: str = "log_pos") -> Column:
    """Where to start reading a change log without a snapshot.

    ``earliest``: everything; ``offset``: positions >= value; ``timestamp``:
    changes with ``ts_ms >= value``.
    The condition is pushed into the scan of the landed log.
    """
    if mode == "earliest":
        return F.lit(True)
    if mode == "offset":
        return F.col(pos_col) >= F.lit(int(value))
    if mode == "timestamp":
        return F.col("doc.ts_ms") >= F.lit(int(value))
    raise ValueError(f"unknown startup mode {mode!r}")
