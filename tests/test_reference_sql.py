"""Each job equals its reference SQL (run in DuckDB) on the scale-0.01 tables and
on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from rillet.plans import clicks, gauge, hub, lines, orders, scores, sensors, visits, watermarks
from rillet.streaming import orders as stream_orders
from tests.frames import data_dir, duckdb_rows, same_rows, spark_rows

CASES = [
    (clicks.top_urls_per_window, clicks.TOP_URLS_PER_WINDOW_SQL),
    (clicks.url_views_sliding, clicks.URL_VIEWS_SLIDING_SQL),
    (clicks.user_clicks_tumbling, clicks.USER_CLICKS_TUMBLING_SQL),
    (clicks.unique_visitors_per_window, clicks.UNIQUE_VISITORS_PER_WINDOW_SQL),
    (clicks.views_per_visitor_sliding, clicks.VIEWS_PER_VISITOR_SLIDING_SQL),
    (clicks.url_early_counts, clicks.URL_EARLY_COUNTS_SQL),
    (clicks.click_dedup, clicks.CLICK_DEDUP_SQL),
    (clicks.daily_url_counts, clicks.DAILY_URL_COUNTS_SQL),
    (watermarks.watermark_bounded_audit, watermarks.WATERMARK_BOUNDED_AUDIT_SQL),
    (watermarks.watermark_punctuated_audit, watermarks.WATERMARK_PUNCTUATED_AUDIT_SQL),
    (watermarks.watermark_source_audit, watermarks.WATERMARK_SOURCE_AUDIT_SQL),
    (watermarks.watermark_delay_search, watermarks.WATERMARK_DELAY_SEARCH_SQL),
    (watermarks.sensor_late_readings, watermarks.SENSOR_LATE_READINGS_SQL),
    (watermarks.sensor_deadline_timer, watermarks.SENSOR_DEADLINE_TIMER_SQL),
    (watermarks.click_event_timers, watermarks.CLICK_EVENT_TIMERS_SQL),
    (watermarks.late_click_counts, watermarks.LATE_CLICK_COUNTS_SQL),
    (watermarks.late_click_side_output, watermarks.LATE_CLICK_SIDE_OUTPUT_SQL),
    (watermarks.late_click_reconcile, watermarks.LATE_CLICK_RECONCILE_SQL),
    (watermarks.allowed_lateness_updates, watermarks.ALLOWED_LATENESS_UPDATES_SQL),
    (watermarks.stream_top_urls_result, watermarks.STREAM_TOP_URLS_SQL),
    (watermarks.stream_unique_visitors_result, watermarks.STREAM_UNIQUE_VISITORS_SQL),
    (sensors.sensor_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    (sensors.sensor_sum_changelog, sensors.SENSOR_SUM_CHANGELOG_SQL),
    (sensors.sensor_reading_dedup, sensors.SENSOR_READING_DEDUP_SQL),
    (sensors.sensor_hourly_stats, sensors.SENSOR_HOURLY_STATS_SQL),
    (sensors.sensor_arrival_window_sum, sensors.SENSOR_ARRIVAL_WINDOW_SUM_SQL),
    (sensors.sensor_arrival_window_contents, sensors.SENSOR_ARRIVAL_WINDOW_CONTENTS_SQL),
    (sensors.sensor_processing_timers, sensors.SENSOR_PROCESSING_TIMERS_SQL),
    (sensors.sensor_filter_roundtrip, sensors.SENSOR_FILTER_ROUNDTRIP_SQL),
    (sensors.window_udf_sensor_reduce, sensors.WINDOW_UDF_SENSOR_REDUCE_SQL),
    (scores.weighted_score_average, scores.WEIGHTED_SCORE_AVERAGE_SQL),
    (scores.aggregate_udf_weighted_avg, scores.AGGREGATE_UDF_WEIGHTED_AVG_SQL),
    (scores.top_two_scores, scores.TOP_TWO_SCORES_SQL),
    (scores.table_aggregate_udf_top2, scores.TABLE_AGGREGATE_UDF_TOP2_SQL),
    (gauge.gauge_filtered_sum_sink, gauge.GAUGE_FILTERED_SUM_SINK_SQL),
    (gauge.gauge_view_over_sum, gauge.GAUGE_VIEW_OVER_SUM_SQL),
    (lines.ingest_sensor_lines, lines.INGEST_SENSOR_LINES_SQL),
    (lines.ingest_click_lines, lines.INGEST_CLICK_LINES_SQL),
    (lines.socket_word_count, lines.SOCKET_WORD_COUNT_SQL),
    (lines.tokenize_lines_cross_lateral, lines.TOKENIZE_LINES_CROSS_LATERAL_SQL),
    (lines.tokenize_lines_left_lateral, lines.TOKENIZE_LINES_LEFT_LATERAL_SQL),
    (lines.table_udf_split, lines.TABLE_UDF_SPLIT_SQL),
    (lines.sensor_line_window_reduce, lines.SENSOR_LINE_WINDOW_REDUCE_SQL),
    (orders.order_payment_timeouts, orders.ORDER_PAYMENT_TIMEOUTS_SQL),
    (orders.order_lifecycle_daily, orders.ORDER_LIFECYCLE_DAILY_SQL),
    (orders.cart_to_checkout_funnel, orders.CART_TO_CHECKOUT_FUNNEL_SQL),
    (hub.hub_change_capture, hub.HUB_CHANGE_CAPTURE_SQL),
    (hub.hub_current_state, hub.HUB_CURRENT_STATE_SQL),
    (hub.cdc_startup_position, hub.CDC_STARTUP_POSITION_SQL),
    (hub.hub_change_counts_daily, hub.HUB_CHANGE_COUNTS_DAILY_SQL),
    (hub.hub_snapshot_drift, hub.HUB_SNAPSHOT_DRIFT_SQL),
    (hub.hub_history, hub.HUB_HISTORY_SQL),
    (visits.user_sessions, visits.USER_SESSIONS_SQL),
    (visits.page_flow, visits.PAGE_FLOW_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    (stream_orders.order_facts_stream, stream_orders.ORDER_FACTS_SQL),
    (sensors.window_process_udf_longest_rise, sensors.WINDOW_PROCESS_UDF_LONGEST_RISE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    df = job(spark, base)
    ok, message = same_rows(spark_rows(df), duckdb_rows(base, sql, df.columns))
    assert ok, message
