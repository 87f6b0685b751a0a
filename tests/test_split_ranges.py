"""The ordered jobs give the same rows when their scans are cut into many small
ranges (and hot keys are split), as they are on large tables."""

import inspect

import pytest
from pyspark.sql import functions as F

from rillet.plans import models, orders, sensors, watermarks
from rillet.streaming import timers
from tests.frames import data_dir, duckdb_rows, same_rows, spark_rows

CASES = [
    (watermarks.watermark_bounded_audit, watermarks.WATERMARK_BOUNDED_AUDIT_SQL),
    (watermarks.watermark_delay_search, watermarks.WATERMARK_DELAY_SEARCH_SQL),
    (watermarks.sensor_deadline_timer, watermarks.SENSOR_DEADLINE_TIMER_SQL),
    (watermarks.click_event_timers, watermarks.CLICK_EVENT_TIMERS_SQL),
    (watermarks.allowed_lateness_updates, watermarks.ALLOWED_LATENESS_UPDATES_SQL),
    (watermarks.stream_unique_visitors_result, watermarks.STREAM_UNIQUE_VISITORS_SQL),
    (sensors.sensor_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    (sensors.sensor_sum_changelog, sensors.SENSOR_SUM_CHANGELOG_SQL),
    (orders.order_payment_timeouts, orders.ORDER_PAYMENT_TIMEOUTS_SQL),
    (orders.cart_to_checkout_funnel, orders.CART_TO_CHECKOUT_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_ranges_same_rows(spark, job, sql):
    assert "rows_per_bucket" in inspect.signature(job).parameters
    base = data_dir("sf0.01")
    df = job(spark, base, rows_per_bucket=700)
    ok, message = same_rows(spark_rows(df), duckdb_rows(base, sql, df.columns))
    assert ok, message


def test_window_reduce_in_pieces(spark):
    base = data_dir("sf0.01")
    df = sensors.window_udf_sensor_reduce(spark, base, rows_per_piece=500)
    expected = duckdb_rows(base, sensors.WINDOW_UDF_SENSOR_REDUCE_SQL, df.columns)
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_more_readings_take_more_tasks(spark):
    readings = spark.range(8_000).selectExpr("concat('s', id % 4000) AS id", "id * 5 AS arrival_ms", "id AS seq", "1L AS readings")
    found = timers.silence_timers(readings, 10_000, rows_per_task=200)
    assert _largest_task(found) < 400
    assert found.where("fired").count() == found.where("not fired").count() == 4_000
    assert found.agg(F.sum("readings")).first()[0] == 8_000


def test_more_users_take_more_tasks(spark):
    light = spark.range(2_000).selectExpr("concat('u', id % 1000) AS user_name", "concat('/', id) AS url", "id * 60000 AS event_ms")
    busy = spark.range(300).selectExpr("'busy' AS user_name", "concat('/', id % 3) AS url", "id * 30000 AS event_ms")
    found = models.user_click_features(light.unionByName(busy), rows_per_task=250)
    assert _largest_task(found) < 100
    assert found.where("clicks = 2 AND urls = 2 AND clicks_per_minute = 1").count() == 1_000
    assert [tuple(r)[:3] + (r.clicks_per_minute,) for r in found.where("user_name = 'busy'").collect()] == [("busy", 300, 3, 2.0)]
