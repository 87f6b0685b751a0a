"""Visits of users to the site, from the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to, utc_day
from rillet.sources.tables import read_table


def user_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each user's clicks cut into visits wherever ``gap_ms`` pass without a click.

    All clicks of a user within one slot of ``gap_ms`` belong to one visit, so
    clicks are first summed up per slot and page.  Only these sums are put in
    order, and a user with any number of clicks has no more of them than the
    log has slots.  Redelivered clicks count once.
    """
    clicks = read_table(spark, base_dir, "click_log").where("user_name is not null and event_ms is not null")
    pages = (clicks.groupBy("user_name", floor_to(F.col("event_ms"), gap_ms).alias("slot"), "url")
             .agg(F.count_distinct("event_ms").alias("clicks"), F.min("event_ms").alias("first"),
                  F.max("event_ms").alias("last")))
    in_order = Window.partitionBy("user_name").orderBy("slot")
    slots = (pages.groupBy("user_name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("silence", F.col("first") - F.lag("last").over(in_order))
             .withColumn("session_start", F.last(F.when(F.coalesce(F.col("silence") >= gap_ms, F.lit(True)),
                                                        F.col("first")), ignorenulls=True).over(in_order))
             .withColumn("session_end", F.max("last").over(Window.partitionBy("user_name", "session_start"))))
    return (pages.join(slots.drop("first", "last", "silence"), ["user_name", "slot"])
            .groupBy("user_name", "session_start", "session_end")
            .agg(F.sum("clicks").alias("clicks"), F.count_distinct("url").alias("pages"),
                 F.min(F.when(F.col("first") == F.col("session_start"), F.col("url"))).alias("entry_url"),
                 F.min(F.when(F.col("last") == F.col("session_end"), F.col("url"))).alias("exit_url")))


USER_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT user_name, url, event_ms FROM click_log
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
g AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY user_name ORDER BY event_ms) < 1800000
                     THEN 0 ELSE 1 END AS begins FROM c),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_name ORDER BY event_ms) AS visit FROM g),
b AS (SELECT *, min(event_ms) OVER (PARTITION BY user_name, visit) AS a,
             max(event_ms) OVER (PARTITION BY user_name, visit) AS z FROM s)
SELECT user_name, a AS session_start, z AS session_end, count(*)::BIGINT AS clicks,
       count(DISTINCT url)::BIGINT AS pages, min(url) FILTER (WHERE event_ms = a) AS entry_url,
       min(url) FILTER (WHERE event_ms = z) AS exit_url
FROM b GROUP BY user_name, a, z
"""


def page_flow(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """How often, and for how many users, a visit goes from one url to the next.

    A visit begins with a move from null and ends with one to null; clicks that are
    ``gap_ms`` or more apart belong to different visits.  Of simultaneous clicks the
    smaller url comes first, and redelivered ones count once.  A click within the gap
    lies in the same slot of ``gap_ms`` or the next one, so only slots are put in order
    per user, and users with very many clicks are spread like all others.
    """
    clicks = (read_table(spark, base_dir, "click_log").select("user_name", "url", "event_ms").dropna().distinct()
              .select("user_name", floor_to(F.col("event_ms"), gap_ms).alias("slot"), F.struct("event_ms", "url").alias("click")))
    in_user, in_slot = Window.partitionBy("user_name").orderBy("slot"), Window.partitionBy("user_name", "slot").orderBy("click")
    slots = (clicks.groupBy("user_name", "slot").agg(F.min("click").alias("first"), F.max("click").alias("last"))
             .select("user_name", "slot", F.lag("last").over(in_user).alias("before"), F.lead("first").over(in_user).alias("after")))
    placed = (clicks.withColumn("previous", F.lag("click").over(in_slot)).withColumn("next", F.lead("click").over(in_slot))
              .join(slots, ["user_name", "slot"])
              .withColumn("previous", F.coalesce("previous", "before")).withColumn("next", F.coalesce("next", "after")))
    joined = lambda a, b: F.coalesce(F.col(f"{b}.event_ms") - F.col(f"{a}.event_ms") < gap_ms, F.lit(False))
    move = lambda a, b: F.struct(a.alias("from_url"), b.alias("to_url"))
    url, none = F.col("click.url"), F.lit(None).cast("string")
    moves = F.array(move(F.when(joined("previous", "click"), F.col("previous.url")), url),
                    F.when(~joined("click", "next"), move(url, none)))
    return (placed.select("user_name", F.explode(F.array_compact(moves)).alias("move")).groupBy("move", "user_name").count()
            .groupBy("move.from_url", "move.to_url").agg(F.sum("count").alias("moves"), F.count("*").alias("users")))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day (UTC), how many clicked on that day and on each later one."""
    days = (read_table(spark, base_dir, "click_log").where("user_name is not null and event_ms is not null")
            .select("user_name", F.to_date(utc_day(F.col("event_ms"))).alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("user_name"))
    counts = (days.withColumn("cohort", first)
              .groupBy("cohort", F.datediff("day", "cohort").alias("days_later")).agg(F.count("*").alias("users")))
    return counts.select(F.col("cohort").cast("string").alias("cohort_day"), "days_later",
                         F.max("users").over(Window.partitionBy("cohort")).alias("cohort_users"), "users")


PAGE_FLOW_SQL = """
WITH c AS (SELECT DISTINCT user_name, url, event_ms FROM click_log
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND event_ms IS NOT NULL),
n AS (SELECT *, lag(event_ms) OVER w AS a, lag(url) OVER w AS before, lead(event_ms) OVER w AS z
      FROM c WINDOW w AS (PARTITION BY user_name ORDER BY event_ms, url)),
m AS (SELECT user_name, CASE WHEN event_ms - a < 1800000 THEN before END AS from_url, url AS to_url FROM n
      UNION ALL SELECT user_name, url, NULL FROM n WHERE z IS NULL OR z - event_ms >= 1800000)
SELECT from_url, to_url, count(*) AS moves, count(DISTINCT user_name) AS users FROM m GROUP BY ALL
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_name, epoch_ms(event_ms)::DATE AS day FROM click_log
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT user_name, min(day) AS cohort FROM d GROUP BY user_name)
SELECT cohort::VARCHAR AS cohort_day, (day - cohort)::INTEGER AS days_later,
       (SELECT count(*) FROM f g WHERE g.cohort = f.cohort) AS cohort_users, count(*) AS users
FROM d JOIN f USING (user_name) GROUP BY cohort, day
"""
