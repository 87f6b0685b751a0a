"""Splitting of raw lines the way the line-oriented feeds define it.

A line is split at every single separator character and trailing empty fields
are dropped, while leading and inner empty fields stay (``"a  b "`` gives
``a, "", b``).  An empty line gives one empty field; a line of separators only
gives none.  Field trimming, where a feed asks for it, removes the characters
up to U+0020 (space, tab and other control characters) from both ends.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str) -> Column:
    """Fields of ``line`` split at each ``sep`` with trailing empty fields dropped."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(line, quoted + r"+\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def trim_control(value: Column) -> Column:
    """Remove characters up to U+0020 from both ends of ``value``."""
    return F.regexp_replace(value, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def integer_field(value: Column, type_name: str = "bigint") -> Column:
    """``value`` as an integer if it is an optional sign and ASCII digits in range, else null."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(type_name))


def tokens_with_length(line: Column) -> Column:
    """``array<struct<word, length>>`` of the space-split tokens of ``line``."""
    return F.transform(split_fields(line, " "),
                       lambda w: F.struct(w.alias("word"), F.length(w).alias("length")))
