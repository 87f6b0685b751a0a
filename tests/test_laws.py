"""Laws the jobs keep: nothing lost between outputs, folds agree with totals,
and results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from rillet.plans import clicks, orders, scores, sensors, watermarks
from tests.frames import data_dir, same_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counted_plus_too_late_is_every_good_line(spark, scale):
    base = data_dir(scale)
    rec = {r.url: r for r in watermarks.late_click_reconcile(spark, base).collect()}
    # The row with a null url holds the bad lines; every url row splits its lines.
    assert all(r.counted + r.too_late == r.lines for u, r in rec.items() if u is not None)
    counted = watermarks.late_click_counts(spark, base).agg(F.sum("clicks")).first()[0] or 0
    side = watermarks.late_click_side_output(spark, base).count()
    good = sum(r.lines for u, r in rec.items() if u is not None)
    assert counted + side == good
    clicks_in_feed = spark.read.parquet(f"{base}/text_lines.parquet") \
        .where("channel = 'click'").count()
    assert sum(r.lines for r in rec.values()) == clicks_in_feed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_paid_plus_timeouts_is_starts(spark, scale):
    base = data_dir(scale)
    daily = orders.order_lifecycle_daily(spark, base).collect()
    assert all(r.paid + r.timeouts == r.starts for r in daily)
    assert sum(r.starts for r in daily) == orders.order_payment_timeouts(spark, base).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changelog_folds_to_totals(spark, scale):
    base = data_dir(scale)
    folded = {r.id: r.sum_vc for r in sensors.fold_changelog(
        sensors.sensor_sum_changelog(spark, base, sink=None)).collect()}
    totals = {r.id: r.t for r in spark.read.parquet(f"{base}/sensor_readings.parquet")
              .where("vc IS NOT NULL").groupBy("id").agg(F.sum("vc").alias("t")).collect()}
    assert folded == totals
    last = {}
    for r in sensors.sensor_running_sum(spark, base).orderBy("seq").collect():
        last[r.id] = r.running_vc
    assert last == totals


@pytest.mark.parametrize("rows_per_group", [1_000_000, 5])
def test_udaf_equals_native_average(spark, rows_per_group):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        got = spark_rows(scores.aggregate_udf_weighted_avg(spark, base,
                                                           rows_per_group=rows_per_group))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    ok, message = same_rows(got, spark_rows(scores.weighted_score_average(spark, base)))
    assert ok, message


@pytest.mark.parametrize("job", [clicks.top_urls_per_window, watermarks.click_event_timers,
                                 sensors.window_udf_sensor_reduce,
                                 scores.table_aggregate_udf_top2],
                         ids=lambda f: f.__name__)
def test_partitioning_does_not_change_results(spark, job):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, max_bytes in (("3", "64k"), ("11", "128m")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
            kwargs = {"sink": None} if job is clicks.top_urls_per_window else {}
            results.append(spark_rows(job(spark, base, **kwargs)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ok, message = same_rows(results[0], results[1])
    assert ok, message
