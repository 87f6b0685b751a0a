"""Table sinks: write a result once and read it back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Pass as a sink to write into a new folder of the job under the shared
#: checkpoint root; pass None to only return the DataFrame.
AUTO = "auto"


def resolve(df: DataFrame, sink: str | None, job: str) -> str | None:
    """The folder a job writes an output to, or None for no write."""
    if sink != AUTO:
        return sink
    from rillet.session import job_dir

    return job_dir(df.sparkSession, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table.

    The default mode refuses to write over an existing folder; pass
    ``mode="append"`` to add to one.  Reading the files back cuts the lineage:
    later steps start from storage
    and a lost executor costs a re-read, not a recomputation.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def write_tagged(df: DataFrame, path: str, tag_col: str = "tag",
                 mode: str = "errorifexists") -> DataFrame:
    """Write one job's several named outputs (main, side outputs, quarantine) as one
    table partitioned by ``tag_col``; a reader of one output prunes to its folder."""
    return write_table(df, path, partition_by=[tag_col], mode=mode)
