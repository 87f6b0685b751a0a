"""Click-log traffic jobs: windowed counts, top urls, visitors, daily traffic.

Every job reads ``click_log`` with its declared schema and lets the parquet
scan prune columns and push the not-null filters.  Windows are computed on
the millisecond column; see :mod:`rillet.operators.windows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to, utc_day, utc_text
from rillet.operators.ranking import top_n_per_group
from rillet.operators.windows import (cumulative_ticks, windowed_count,
                                      windowed_distinct)
from rillet.sources.tables import read_table
from rillet.sources.sinks import AUTO, resolve, write_table

SLIDE_SIZE_MS, SLIDE_STEP_MS = 10_000, 5_000


def _clicks(spark: SparkSession, base_dir: str, *required: str) -> DataFrame:
    df = read_table(spark, base_dir, "click_log")
    for col in required:
        df = df.where(F.col(col).isNotNull())
    return df


def url_window_counts(spark: SparkSession, base_dir: str, size_ms: int = SLIDE_SIZE_MS,
                      slide_ms: int = SLIDE_STEP_MS) -> DataFrame:
    """Clicks per url in each event-time window: url, window_start, window_end, views."""
    clicks = _clicks(spark, base_dir, "url", "event_ms")
    return windowed_count(clicks, "event_ms", ["url"], size_ms, slide_ms, "views")


def url_views_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per url in every 10 s window sliding by 5 s, with the window bounds."""
    return url_window_counts(spark, base_dir).select(
        "url", "window_start", "window_end", "views")


def rank_urls(counts: DataFrame, n: int) -> DataFrame:
    """Top ``n`` urls of each window by views, ties broken by url (code-point order)."""
    ranked = top_n_per_group(counts, ["window_start"],
                             [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"),
                         "url", "views")


def top_urls_per_window(spark: SparkSession, base_dir: str, n: int = 2,
                        sink: str | None = AUTO) -> DataFrame:
    """The ``n`` most clicked urls of every 10 s window sliding by 5 s.

    Plan: scan (url, event_ms) -> expand each click into its two windows ->
    partial count -> shuffle on (window, url) -> final count -> per-partition
    group limit -> shuffle on window -> rank.  Only counted pairs and at most
    ``n`` rows per window and task cross the second shuffle.
    """
    ranked = rank_urls(url_window_counts(spark, base_dir), n)
    path = resolve(ranked, sink, "top_urls_per_window")
    return write_table(ranked, path) if path else ranked


def top_url_report(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """One readable line per window: formatted bounds and the ranked urls with counts."""
    ranked = rank_urls(url_window_counts(spark, base_dir), n)
    # Grouping by the ranking's own partition key reuses its shuffle; each
    # list holds at most n entries.
    per_window = (ranked.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct("rank", "url", "views"))).alias("top"))
        .withColumn("window_end", F.col("window_start") + F.lit(SLIDE_SIZE_MS)))
    return per_window.select(
        "window_start",
        utc_text(F.col("window_start")).alias("window_start_text"),
        utc_text(F.col("window_end")).alias("window_end_text"),
        F.transform("top", lambda x: x["url"]).alias("ranked"),
        F.concat(
            F.lit("window "), utc_text(F.col("window_start")), F.lit(" - "),
            utc_text(F.col("window_end")), F.lit(": "),
            F.array_join(F.transform("top", lambda x: F.format_string(
                "No.%d %s (%d views)", x["rank"], x["url"], x["views"])), "; "),
        ).alias("message"))


def user_clicks_tumbling(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Clicks per user in each 5 s tumbling window."""
    clicks = _clicks(spark, base_dir, "user_name", "event_ms")
    return windowed_count(clicks, "event_ms", ["user_name"], size_ms, None, "clicks")


def unique_visitors_per_window(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                               sink: str | None = AUTO) -> DataFrame:
    """Exact distinct users of every 10 s tumbling window (no key but the window)."""
    clicks = _clicks(spark, base_dir, "user_name", "event_ms")
    out = windowed_distinct(clicks, "event_ms", "user_name", size_ms,
                            distinct_name="visitors").select(
        "window_start", "window_end", "visitors")
    path = resolve(out, sink, "unique_visitors_per_window")
    return write_table(out, path) if path else out


def views_per_visitor_sliding(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                              slide_ms: int = 2_000) -> DataFrame:
    """Clicks divided by exact distinct users in every 10 s window sliding by 2 s."""
    clicks = _clicks(spark, base_dir, "user_name", "event_ms")
    per = windowed_distinct(clicks, "event_ms", "user_name", size_ms, slide_ms,
                            rows_col="views", distinct_name="visitors")
    return per.select("window_start", "window_end", F.col("views").cast("bigint"), "visitors",
                      (F.col("views") / F.col("visitors")).cast("double")
                      .alias("views_per_visitor"))


def url_early_counts(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                     step_ms: int = 1_000) -> DataFrame:
    """Cumulative clicks per url inside each 10 s window at every elapsed second."""
    clicks = _clicks(spark, base_dir, "url", "event_ms")
    return cumulative_ticks(clicks, "event_ms", ["url"], size_ms, step_ms, "clicks")


def click_dedup(spark: SparkSession, base_dir: str, sink: str | None = AUTO) -> DataFrame:
    """Keep the first delivery (smallest offset_id) of each (user, url, event time).

    ``min`` over a struct led by ``offset_id`` picks the whole first row and is
    a partial aggregate, so a group of many copies is combined before the
    shuffle.  Grouping treats nulls as equal, as redeliveries require.
    """
    clicks = read_table(spark, base_dir, "click_log")
    first = clicks.groupBy("user_name", "url", "event_ms").agg(
        F.min(F.struct("offset_id", "arrival_ms", "source_wm_ms")).alias("first"))
    out = first.select(F.col("first.offset_id").alias("offset_id"), "user_name", "url",
                       "event_ms", F.col("first.arrival_ms").alias("arrival_ms"),
                       F.col("first.source_wm_ms").alias("source_wm_ms"))
    path = resolve(out, sink, "click_dedup")
    return write_table(out, path) if path else out


def daily_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and url: clicks and distinct non-null users.

    Counted in two partial aggregations (per day, url and user; then per day
    and url) instead of a distinct aggregate over raw rows.
    """
    clicks = _clicks(spark, base_dir, "url", "event_ms")
    per_user = (clicks.select(utc_day(F.col("event_ms")).alias("day"), "url", "user_name")
                .groupBy("day", "url", "user_name").agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("day", "url").agg(
        F.sum("n").cast("bigint").alias("clicks"),
        F.count("user_name").alias("users"))


def hourly_unique_users_approx(spark: SparkSession, base_dir: str,
                               rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct users per event-time hour.

    With ``rsd = 0.01`` the sketch has 2^14 registers: a relative standard error
    near 0.8 %, and near-exact linear counting for small hours.  Sketches merge
    on the map side, so the shuffle carries one small sketch per hour and task.
    """
    clicks = _clicks(spark, base_dir, "user_name", "event_ms")
    return (clicks.select(floor_to(F.col("event_ms"), 3_600_000).alias("hour_start"),
                          "user_name")
            .groupBy("hour_start").agg(
                F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct("user_name", rsd).cast("double")
                .alias("users_estimate")))


def url_heavy_hitters_approx(spark: SparkSession, base_dir: str, phi: float = 0.01,
                             eps: float = 0.001) -> DataFrame:
    """Urls with at least ``phi`` of all clicks, with estimated counts (error < eps x N).

    Each partition ships a Misra-Gries summary of at most 1/eps urls instead of
    all its distinct urls (:mod:`rillet.operators.sketches`).
    """
    from rillet.operators.sketches import heavy_hitters

    clicks = _clicks(spark, base_dir, "url")
    return heavy_hitters(clicks, "url", phi, eps).select(F.col("value").alias("url"),
                                                         F.col("est").alias("est_views"))


def arrival_delay_quantiles(spark: SparkSession, base_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Daily percentiles (approximate) and maximum of arrival_ms - event_ms.

    ``percentile_approx`` with accuracy 10,000 keeps each reported rank within
    n / 10,000 of the exact one; its summaries merge on the map side.
    """
    clicks = _clicks(spark, base_dir, "event_ms")
    delays = clicks.select(utc_day(F.col("arrival_ms")).alias("day"),
                           (F.col("arrival_ms") - F.col("event_ms")).alias("delay"))
    agg = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay"))
    return agg.select("day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_delay")


# Reference SQL (DuckDB) over views named after the tables.

URL_VIEWS_SLIDING_SQL = """
WITH c AS (SELECT url, event_ms FROM click_log WHERE url IS NOT NULL AND event_ms IS NOT NULL),
w AS (
  SELECT url, (floor(event_ms / 5000) * 5000)::BIGINT AS window_start FROM c
  UNION ALL
  SELECT url, (floor(event_ms / 5000) * 5000 - 5000)::BIGINT FROM c)
SELECT url, window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS views
FROM w GROUP BY url, window_start
"""

TOP_URLS_PER_WINDOW_SQL = """
WITH counts AS (""" + URL_VIEWS_SLIDING_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, url ASC) AS rank
      FROM counts)
SELECT window_start, window_end, rank::INTEGER AS rank, url, views FROM r WHERE rank <= 2
"""

USER_CLICKS_TUMBLING_SQL = """
SELECT user_name, (floor(event_ms / 5000) * 5000)::BIGINT AS window_start,
       (floor(event_ms / 5000) * 5000 + 5000)::BIGINT AS window_end, count(*)::BIGINT AS clicks
FROM click_log WHERE user_name IS NOT NULL AND event_ms IS NOT NULL
GROUP BY 1, 2, 3
"""

UNIQUE_VISITORS_PER_WINDOW_SQL = """
SELECT (floor(event_ms / 10000) * 10000)::BIGINT AS window_start,
       (floor(event_ms / 10000) * 10000 + 10000)::BIGINT AS window_end,
       count(DISTINCT user_name)::BIGINT AS visitors
FROM click_log WHERE user_name IS NOT NULL AND event_ms IS NOT NULL
GROUP BY 1, 2
"""

VIEWS_PER_VISITOR_SLIDING_SQL = """
WITH c AS (SELECT user_name, event_ms FROM click_log
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
w AS (SELECT user_name, (floor(event_ms / 2000) * 2000 - k * 2000)::BIGINT AS window_start
      FROM c, range(0, 5) t(k))
SELECT window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS views,
       count(DISTINCT user_name)::BIGINT AS visitors,
       count(*)::DOUBLE / count(DISTINCT user_name) AS views_per_visitor
FROM w GROUP BY window_start
"""

URL_EARLY_COUNTS_SQL = """
WITH c AS (SELECT url, (floor(event_ms / 10000) * 10000)::BIGINT AS ws, event_ms
           FROM click_log WHERE url IS NOT NULL AND event_ms IS NOT NULL),
t AS (SELECT url, ws, ws + j * 1000 AS tick_ms, event_ms FROM c, range(1, 11) r(j))
SELECT url, ws AS window_start, ws + 10000 AS window_end, tick_ms::BIGINT AS tick_ms,
       count(*)::BIGINT AS clicks
FROM t WHERE event_ms < tick_ms GROUP BY url, ws, tick_ms
"""

CLICK_DEDUP_SQL = """
SELECT offset_id, user_name, url, event_ms, arrival_ms, source_wm_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, url, event_ms ORDER BY offset_id) AS rn
  FROM click_log) WHERE rn = 1
"""

DAILY_URL_COUNTS_SQL = """
SELECT strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d') AS day, url,
       count(*)::BIGINT AS clicks, count(DISTINCT user_name)::BIGINT AS users
FROM click_log WHERE url IS NOT NULL AND event_ms IS NOT NULL GROUP BY 1, 2
"""

TOP_URL_REPORT_SQL = """
WITH t AS (""" + TOP_URLS_PER_WINDOW_SQL + """)
SELECT window_start,
       strftime(make_timestamp(window_start * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start_text,
       strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end_text,
       list(url ORDER BY rank) AS ranked
FROM t GROUP BY window_start, window_end
"""
