"""Generated tables, tagged sinks, raw line streams and event-time columns."""

import os
import tempfile

from pyspark.sql import functions as F

from rillet.functions.timefmt import event_time
from rillet.sources.generated import Choice, Sequence, UniformInt, generated_table
from rillet.plans import lines
from rillet.sources.sinks import write_tagged
from rillet.sources.tables import line_stream
from rillet.streaming.runner import run_available
from tests.tables import write_tables


def test_generated_table_is_seeded_and_in_range(spark):
    spec = {"id": UniformInt(1, 10), "ts": Sequence(1), "vc": UniformInt(1, 100),
            "user": Choice(("Mary", "Alice", "Bob", "Cary"))}
    a = generated_table(spark, 5000, spec, seed=7, partitions=3)
    b = generated_table(spark, 5000, spec, seed=7, partitions=5)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("id"), F.max("id"), F.min("vc"), F.max("vc"), F.countDistinct("ts"),
                  F.countDistinct("user")).first()
    assert tuple(stats) == (1, 10, 1, 100, 5000, 4)


def test_tagged_outputs(spark):
    df = spark.createDataFrame([(1, "main"), (2, "late"), (3, "main")], "v int, tag string")
    path = os.path.join(tempfile.mkdtemp(prefix="rillet-tagged-"), "out")
    out = write_tagged(df, path)
    assert sorted(r.v for r in out.where("tag = 'main'").collect()) == [1, 3]
    assert {"tag=late", "tag=main"} <= set(os.listdir(path))


def test_line_stream_reads_every_line(spark):
    folder = tempfile.mkdtemp(prefix="rillet-lines-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("s1,1,1\nhello word\n\n")
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-lines-out-"), "t")
    writer = line_stream(spark, folder).writeStream.format("parquet").option("path", out)
    run_available(writer, out + "_ckpt")
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["", "hello word",
                                                                           "s1,1,1"]


def test_event_time_units(spark):
    df = spark.createDataFrame([(1_000, 1)], "ms bigint, s bigint")
    row = df.select(F.unix_millis(event_time(F.col("ms"))).alias("a"),
                    F.unix_millis(event_time(F.col("s"), "s")).alias("b")).first()
    assert (row.a, row.b) == (1_000, 1_000)


def test_generated_stream_equals_table(spark):
    from rillet.sources.generated import generated_stream

    spec = {"id": UniformInt(1, 10), "ts": Sequence(1), "vc": UniformInt(1, 100)}
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-gen-"), "t")
    query = (generated_stream(spark, 100, spec, seed=3).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", out + "_ckpt")
             .trigger(processingTime="100 milliseconds").start())
    try:
        while query.lastProgress is None or query.lastProgress.get("batchId", 0) < 2:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    got = spark.read.parquet(out).collect()
    n = len(got)
    assert n >= 300 and n % 100 == 0
    assert sorted(got) == sorted(generated_table(spark, n, spec, seed=3).collect())


def test_good_and_bad_lines_are_written_together(spark, tmp_path):
    base = write_tables(spark, {"text_lines": [(1, "click", "u /a 5", 0), (2, "click", "bad", 0), (3, "sensor", "s1,7,8", 0),
                                               (4, "sensor", "", 0), (5, "click", "u /b\t\u0085 6", 0)]})
    found = lines.ingest_click_lines(spark, base, f"{tmp_path}/clicks").collect()
    # U+0085 ends a line but is no character to trim, nor is the tab before it.
    assert sorted(map(tuple, found)) == [(1, "u", "/a", 5), (5, "u", "/b\t\u0085", 6)]
    lines.ingest_sensor_lines(spark, base, f"{tmp_path}/sensors")
    read = lambda name, tag: [r.asDict() for r in spark.read.parquet(f"{tmp_path}/{name}/tag={tag}").collect()]
    assert [(r["line_id"], r["line"]) for r in read("clicks", "bad")] == [(2, "bad")]
    assert [(r["line_id"], r["line"]) for r in read("sensors", "bad")] == [(4, "")]
    assert [(r["line_id"], r["id"], r["ts"], r["vc"]) for r in read("sensors", "good")] == [(3, "s1", 7, 8)]
