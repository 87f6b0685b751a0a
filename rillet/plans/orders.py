"""Order lifecycle jobs: paid and timed-out orders, daily outcomes and payment
latency, plus the cart-to-checkout funnel of the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import utc_day
from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET
from rillet.operators.sequences import classify_matches, first_follower
from rillet.session import materialize
from rillet.sources.sinks import write_table
from rillet.sources.tables import read_table

PAY_WITHIN_MS = 900_000


def order_matches(events: DataFrame, within_ms: int = PAY_WITHIN_MS,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every create with its first later pay of the same order, classified.

    Columns: order_id, user_id, create_ms, status ('paid' / 'timeout'), pay_ms,
    timeout_ms.  Identical input rows count once; only the exact event types
    'create' and 'pay' take part.
    """
    clean = (events.where(F.col("event_type").isin("create", "pay")).distinct())
    starts = first_follower(clean, ["order_id"], "event_ms",
                            F.col("event_type") == F.lit("create"),
                            F.col("event_type") == F.lit("pay"), "follower_ms",
                            rows_per_bucket=rows_per_bucket)
    m = classify_matches(starts, "event_ms", "follower_ms", within_ms)
    return m.select(
        "order_id", "user_id", F.col("event_ms").alias("create_ms"),
        F.when(F.col("matched"), F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(F.col("matched"), F.col("follower_ms")).alias("pay_ms"),
        F.when(~F.col("matched"), F.col("event_ms") + F.lit(within_ms)).alias("timeout_ms"))


def order_payment_timeouts(spark: SparkSession, base_dir: str, paid_sink: str | None = None,
                           timeout_sink: str | None = None,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Orders paid within 15 minutes of creation and orders that time out unpaid.

    With sinks, the paid matches and the timed-out starts are written to two
    separate tables (the main and the side output).
    """
    out = order_matches(read_table(spark, base_dir, "order_events"),
                        rows_per_bucket=rows_per_bucket)
    if paid_sink:
        write_table(out.where(F.col("status") == "paid"), paid_sink)
    if timeout_sink:
        write_table(out.where(F.col("status") == "timeout"), timeout_sink)
    return out


def lower_median_by(df: DataFrame, group_col: str, value_col: str, out_col: str) -> DataFrame:
    """Exact lower median of ``value_col`` per group from a (group, value) histogram.

    Values are first counted per distinct value (a partial aggregate), so the
    ordered step sees at most one row per distinct value of a group.
    """
    hist = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(group_col)
    ranked = (hist.withColumn("__cum", F.sum("__n").over(w))
              .withColumn("__all", F.sum("__n").over(total)))
    return (ranked.where(F.col("__cum") >= F.ceil(F.col("__all") / 2))
            .groupBy(group_col).agg(F.min(value_col).alias(out_col)))


def order_lifecycle_daily(spark: SparkSession, base_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per UTC day of creation: starts, paid within 15 minutes, timeouts, lower median delay."""
    # Counts and the median both read the matched starts: keep them once.
    m = materialize(order_matches(read_table(spark, base_dir, "order_events"),
                                  rows_per_bucket=rows_per_bucket).withColumn(
        "day", utc_day(F.col("create_ms"))))
    counts = m.groupBy("day").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timeouts"))
    paid = m.where(F.col("status") == "paid").select(
        "day", (F.col("pay_ms") - F.col("create_ms")).alias("delay"))
    med = lower_median_by(paid, "day", "delay", "median_pay_delay_ms")
    return counts.join(med, on="day", how="left").select(
        "day", "starts", "paid", "timeouts", "median_pay_delay_ms")


def order_pay_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per UTC day of creation: paid starts and approximate p50 / p90 of the pay delay."""
    m = order_matches(read_table(spark, base_dir, "order_events"),
                      rows_per_bucket=rows_per_bucket)
    paid = m.where(F.col("status") == "paid").select(
        utc_day(F.col("create_ms")).alias("day"),
        (F.col("pay_ms") - F.col("create_ms")).alias("gap"))
    agg = paid.groupBy("day").agg(F.count(F.lit(1)).alias("paid"),
                                  F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("day", "paid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def cart_to_checkout_funnel(spark: SparkSession, base_dir: str, within_ms: int = 1_800_000,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per UTC day: '/cart' clicks, those followed by the user's '/checkout' within 30 min."""
    clicks = (read_table(spark, base_dir, "click_log")
              .where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())
              .where(F.col("url").isin("/cart", "/checkout"))
              .select("user_name", "url", "event_ms").distinct())
    starts = first_follower(clicks, ["user_name"], "event_ms", F.col("url") == F.lit("/cart"),
                            F.col("url") == F.lit("/checkout"), "checkout_ms",
                            rows_per_bucket=rows_per_bucket)
    m = classify_matches(starts, "event_ms", "checkout_ms", within_ms)
    return (m.groupBy(utc_day(F.col("event_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count(F.when(F.col("matched"), 1)).alias("converted"))
            .withColumn("rate", (F.col("converted") / F.col("starts")).cast("double")))


# Reference SQL (DuckDB) over views named after the tables.

_ORDER_MATCHES = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE event_type IN ('create', 'pay')),
c AS (SELECT * FROM e WHERE event_type = 'create'),
m AS (SELECT c.order_id, c.user_id, c.event_ms AS create_ms,
             (SELECT min(p.event_ms) FROM e p WHERE p.order_id = c.order_id
                AND p.event_type = 'pay' AND p.event_ms > c.event_ms) AS f FROM c),
o AS (SELECT *, coalesce(f - create_ms < 900000, false) AS ok FROM m)
"""

ORDER_PAYMENT_TIMEOUTS_SQL = _ORDER_MATCHES + """
SELECT order_id, user_id, create_ms, CASE WHEN ok THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN ok THEN f END AS pay_ms, CASE WHEN NOT ok THEN create_ms + 900000 END AS timeout_ms
FROM o
"""

ORDER_LIFECYCLE_DAILY_SQL = _ORDER_MATCHES + """
SELECT strftime(make_timestamp(create_ms * 1000), '%Y-%m-%d') AS day, count(*)::BIGINT AS starts,
       count(*) FILTER (WHERE ok) AS paid, count(*) FILTER (WHERE NOT ok) AS timeouts,
       quantile_disc(f - create_ms, 0.5) FILTER (WHERE ok) AS median_pay_delay_ms
FROM o GROUP BY 1
"""

CART_TO_CHECKOUT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_name, url, event_ms FROM click_log
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL AND url IN ('/cart', '/checkout')),
s AS (SELECT * FROM e WHERE url = '/cart'),
m AS (SELECT s.event_ms, (SELECT min(k.event_ms) FROM e k WHERE k.user_name = s.user_name
                          AND k.url = '/checkout' AND k.event_ms > s.event_ms) AS f FROM s)
SELECT strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d') AS day, count(*)::BIGINT AS starts,
       count(*) FILTER (WHERE f - event_ms < 1800000) AS converted,
       (count(*) FILTER (WHERE f - event_ms < 1800000))::DOUBLE / count(*) AS rate
FROM m GROUP BY 1
"""
