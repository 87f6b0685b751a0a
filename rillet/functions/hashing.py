"""The classic 31-multiplier string hash as a native column expression.

``h = 0``; for each UTF-16 code unit ``u``: ``h = (31 * h + u) mod 2**32``; the
result is read as a signed 32-bit integer.  Characters outside the basic plane
contribute both surrogate units.  Spark's own ``hash`` is a different function
(Murmur3), so the fold is spelled out: the string is encoded as UTF-16BE, cut
into 4-hex-digit units and folded with ``aggregate`` - all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32


def string_hash(value: Column) -> Column:
    """Signed 32-bit string hash of ``value``; null stays null."""
    units = F.regexp_extract_all(F.hex(F.encode(value, "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * F.lit(31) + F.conv(u, 16, 10).cast("bigint"), F.lit(_MOD)))
    signed = F.when(folded >= F.lit(1 << 31), folded - F.lit(_MOD)).otherwise(folded)
    return F.when(value.isNotNull(), signed.cast("int"))


def string_hash_py(value: str | None) -> int | None:
    """The same hash in plain Python, for caller functions and checks."""
    if value is None:
        return None
    data = value.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) % _MOD
    return h - _MOD if h >= (1 << 31) else h
