"""Helpers for comparing a Spark result with rows from a reference engine."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["click_log", "sensor_readings", "order_events", "order_checkouts", "score_sheet", "text_lines",
          "gauge_samples", "hub_snapshot", "change_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01`` ...) or of the ``odd`` tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    """Compare two row multisets after normalising numbers and nulls."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if g == e:
        return True, ""
    gs, es = set(g), set(e)
    only_g = [r for r in g if r not in es][:5]
    only_e = [r for r in e if r not in gs][:5]
    return False, f"{len(g)} vs {len(e)} rows; only spark {only_g}; only reference {only_e}"
