"""Build small event tables in a scratch folder for tests."""

from __future__ import annotations

import os
import tempfile

from rillet.sources.tables import SCHEMAS


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each ``name -> rows`` as ``<name>.parquet`` with its declared schema."""
    folder = tempfile.mkdtemp(prefix="rillet-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
