"""Parsing of raw line feeds into typed rows, with a quarantine for bad lines.

A line that does not parse is never fatal: it is routed to the quarantine
output with its id, so good rows plus quarantined lines always equal the
input.  Both parsers are plain column expressions (split, regex, try_cast)
and run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import integer_field, split_fields, trim_control


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ok, id, ts, vc`` for comma-separated ``id,ts,vc`` lines.

    Fields are taken as they are (a space makes a number bad); extra fields are
    ignored; ``ts`` must fit a bigint and ``vc`` an int.
    """
    f = split_fields(F.col(line_col), ",")
    ts = integer_field(F.get(f, 1), "bigint")
    vc = integer_field(F.get(f, 2), "int")
    ok = (F.size(f) >= 3) & ts.isNotNull() & vc.isNotNull()
    return lines.select("*", ok.alias("ok"),
                        F.when(ok, F.get(f, 0)).alias("id"),
                        F.when(ok, ts).alias("ts"),
                        F.when(ok, vc).alias("vc"))


def parse_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ok, user_name, url, event_ms`` for space-separated ``user url event_ms`` lines.

    Fields are trimmed of surrounding white space; extra fields are ignored.
    """
    f = split_fields(F.col(line_col), " ")
    event = integer_field(trim_control(F.coalesce(F.get(f, 2), F.lit(""))), "bigint")
    ok = (F.size(f) >= 3) & event.isNotNull()
    return lines.select("*", ok.alias("ok"),
                        F.when(ok, trim_control(F.get(f, 0))).alias("user_name"),
                        F.when(ok, trim_control(F.get(f, 1))).alias("url"),
                        F.when(ok, event).alias("event_ms"))


def split_good_bad(parsed: DataFrame, id_col: str, line_col: str, good_cols: list[str]
                   ) -> tuple[DataFrame, DataFrame]:
    """Typed good rows and the quarantine (``id_col, line_col``) of a parsed feed."""
    good = parsed.where(F.col("ok")).select(id_col, *good_cols)
    bad = parsed.where(~F.col("ok")).select(id_col, line_col)
    return good, bad
