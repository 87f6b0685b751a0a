"""Watermark audits, late-data jobs and event-time timers over arrival-ordered logs.

Every job here needs, for each row, what was seen on all earlier rows of the
whole log.  That is a running aggregate over the arrival order, computed in
ranges (see :mod:`rillet.operators.ordered`), never in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to, seconds_to_ms
from rillet.operators.lateness import is_late, too_late_for_window, with_progress
from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Running, running
from rillet.operators.timers import (fire_after, first_reaching, with_next_rise,
                                     with_watermark_steps)
from rillet.session import materialize
from rillet.sources.lines import parse_click_lines
from rillet.sources.sinks import AUTO, resolve, write_table
from rillet.sources.tables import read_table

# ---------------------------------------------------------------- audits


def watermark_bounded_audit(spark: SparkSession, base_dir: str, delay_ms: int = 2_000,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Bounded-out-of-orderness watermark before each click and whether the click is late."""
    clicks = read_table(spark, base_dir, "click_log").select("offset_id", "event_ms")
    out = with_progress(clicks, "offset_id", F.col("event_ms"), "__m",
                        rows_per_bucket=rows_per_bucket)
    wm = F.col("__m") - F.lit(delay_ms + 1)
    return out.select("offset_id", "event_ms", wm.alias("wm"),
                      is_late(F.col("event_ms"), wm).alias("is_late"))


def watermark_punctuated_audit(spark: SparkSession, base_dir: str, marker: str = "crawler_0",
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Punctuated watermark: only clicks of the marker user move it, to their time minus 1."""
    clicks = read_table(spark, base_dir, "click_log").select("offset_id", "user_name", "event_ms")
    progress = F.when(F.col("user_name") == F.lit(marker), F.col("event_ms") - F.lit(1))
    out = with_progress(clicks, "offset_id", progress, "wm", rows_per_bucket=rows_per_bucket)
    return out.select("offset_id", "user_name", "event_ms", "wm",
                      is_late(F.col("event_ms"), F.col("wm")).alias("is_late"))


def watermark_source_audit(spark: SparkSession, base_dir: str,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Watermark declared by the producers (``source_wm_ms``) in force before each click."""
    clicks = read_table(spark, base_dir, "click_log").select(
        "offset_id", "event_ms", "source_wm_ms")
    out = with_progress(clicks, "offset_id", F.col("source_wm_ms"), "wm",
                        rows_per_bucket=rows_per_bucket)
    return out.select("offset_id", "event_ms", "source_wm_ms", "wm",
                      is_late(F.col("event_ms"), F.col("wm")).alias("is_late"))


# ---------------------------------------------------------------- delay search

_MAX_DELAY_MS = 86_400_000
_COARSE = 1 << 16


def watermark_delay_search(spark: SparkSession, base_dir: str, target: float = 0.001,
                           size_ms: int = 10_000, max_delay_ms: int = _MAX_DELAY_MS,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Smallest watermark delay whose share of too-late clicks stays within ``target``.

    A click is too late under delay ``d`` when ``max_before - d - 1 >= s + size - 1``,
    i.e. when ``d <= slack = max_before - s - size``.  So ``late(d)`` is the
    number of slacks ``>= d`` and the answer is one more than the
    (allowed + 1)-th largest slack.  That order statistic is found exactly from
    two small histograms (slack / 65,536, then the slacks of one coarse cell),
    with slacks clipped to the searched range so both stay bounded.
    """
    clicks = read_table(spark, base_dir, "click_log").select("offset_id", "event_ms") \
        .where(F.col("event_ms").isNotNull())
    scanned = with_progress(clicks, "offset_id", F.col("event_ms"), "__m",
                            rows_per_bucket=rows_per_bucket)
    cap = max_delay_ms + 1
    slack = (F.col("__m") - floor_to(F.col("event_ms"), size_ms) - F.lit(size_ms))
    # least() skips nulls, so the first row (no earlier maximum) is dropped first.
    # The slacks are read by three small aggregations: keep them once.
    slacks = materialize(scanned.where(F.col("__m").isNotNull())
                         .select(F.least(slack, F.lit(cap)).alias("slack"))
                         .where(F.col("slack") >= 0))
    n = clicks.count()
    allowed = math.floor(target * n) if n else 0
    while n and (allowed + 1) / n <= target:
        allowed += 1
    while n and allowed > 0 and allowed / n > target:
        allowed -= 1

    coarse = (slacks.groupBy(F.floor(F.col("slack") / _COARSE).alias("c"))
              .agg(F.count(F.lit(1)).alias("k")).collect())
    coarse = sorted(((int(r["c"]), int(r["k"])) for r in coarse), reverse=True)
    total = sum(k for _, k in coarse)
    delay = 0
    if total > allowed:
        rank = allowed + 1
        seen = 0
        cell = None
        for c, k in coarse:
            if seen + k >= rank:
                cell = c
                break
            seen += k
        fine = (slacks.where(F.floor(F.col("slack") / _COARSE) == cell)
                .groupBy("slack").agg(F.count(F.lit(1)).alias("k")).collect())
        for value, k in sorted(((int(r["slack"]), int(r["k"])) for r in fine), reverse=True):
            if seen + k >= rank:
                delay = value + 1
                break
            seen += k
    if delay > max_delay_ms:
        delay_out = None
        late_rows = slacks.where(F.col("slack") >= max_delay_ms).count()
    else:
        delay_out = delay
        late_rows = slacks.where(F.col("slack") >= delay).count() if total else 0
    return spark.createDataFrame(
        [(float(target), delay_out, int(late_rows), int(n))],
        "target double, delay_ms bigint, late_rows bigint, rows bigint")


# ---------------------------------------------------------------- sensors


def _sensor_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "sensor_readings")
            .where(F.col("ts").isNotNull())
            .withColumn("event_ms", seconds_to_ms(F.col("ts"))))


def sensor_late_readings(spark: SparkSession, base_dir: str, delay_ms: int = 3_000,
                         size_ms: int = 10_000, side_output: str | None = AUTO,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """On-time and late readings per sensor and 10 s event-time window.

    A reading is late when the watermark before it (3 s bounded delay) had
    already closed its window.  With ``side_output`` the late readings are
    also written there unchanged.
    """
    ev = _sensor_events(spark, base_dir)
    out = with_progress(ev, "seq", F.col("event_ms"), "__m", rows_per_bucket=rows_per_bucket)
    wm = F.col("__m") - F.lit(delay_ms + 1)
    classified = (out.withColumn("window_start", floor_to(F.col("event_ms"), size_ms))
                  .withColumn("late", too_late_for_window(wm, F.col("window_start"), size_ms)))
    if side_output:
        # The side output and the counts both read the classified rows.
        classified = materialize(classified)
    late_rows = classified.where(F.col("late")).select("seq", "id", "ts", "vc", "arrival_ms")
    side_path = resolve(late_rows, side_output, "sensor_late_readings_side")
    if side_path:
        write_table(late_rows, side_path)
    return classified.groupBy("id", "window_start").agg(
        F.count(F.when(~F.col("late"), 1)).alias("on_time"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.sum(F.when(~F.col("late"), F.col("vc").cast("bigint"))).alias("vc_sum"))


def sensor_deadline_timer(spark: SparkSession, base_dir: str, deadline_ms: int = 5_000,
                          delay_ms: int = 3_000,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor, one absolute deadline timer set at its first reading: after which
    reading does the 3 s-delay watermark pass it (null: only at end of input)."""
    ev = _sensor_events(spark, base_dir).select("seq", "id", "event_ms")
    steps = materialize(with_next_rise(
        materialize(with_watermark_steps(ev, "seq", "event_ms", delay_ms, rows_per_bucket)),
        "seq", rows_per_bucket))
    firsts = ev.groupBy("id").agg(F.min("seq").alias("first_seq"))
    # The first row whose watermark reaches the deadline: one scalar.
    q = (steps.where(F.col("wm_after") >= F.lit(deadline_ms))
         .agg(F.min("seq").alias("q")).first()["q"])
    at_first = steps.select(F.col("seq").alias("first_seq"), "next_rise")
    q_col = F.lit(q).cast("bigint")
    return (firsts.join(at_first, on="first_seq", how="left")
            .select("id", F.lit(deadline_ms).cast("bigint").alias("deadline_ms"), "first_seq",
                    F.when(q_col.isNull(), F.lit(None).cast("bigint"))
                    .when(F.col("first_seq") <= q_col, q_col)
                    .otherwise(F.col("next_rise")).alias("fired_after_seq")))


# ---------------------------------------------------------------- click timers


def click_event_timers(spark: SparkSession, base_dir: str, delay_after_ms: int = 10_000,
                       watermark_delay_ms: int = 0,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, an event-time timer 10 s after each click; when each registration fires."""
    clicks = (read_table(spark, base_dir, "click_log")
              .where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())
              .select("offset_id", "user_name", "event_ms"))
    steps = materialize(with_next_rise(
        materialize(with_watermark_steps(clicks, "offset_id", "event_ms", watermark_delay_ms,
                                         rows_per_bucket)),
        "offset_id", rows_per_bucket))
    timers = steps.withColumn("timer_ms", F.col("event_ms") + F.lit(delay_after_ms))
    fired = fire_after(timers, "offset_id", "timer_ms", watermark_delay_ms, rows_per_bucket)
    return (fired.groupBy("user_name", "timer_ms", "fires_after")
            .agg(F.min("offset_id").alias("registered_offset"))
            .select("user_name", "timer_ms", "registered_offset",
                    F.col("fires_after").alias("fired_after_offset")))


# ---------------------------------------------------------------- late clicks


def late_click_lines(spark: SparkSession, base_dir: str, delay_ms: int = 2_000,
                     size_ms: int = 10_000, lateness_ms: int = 60_000,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Parsed click lines with their watermark and classification.

    Columns: line_id, ok, user_name, url, event_ms, wm (before the line),
    max_through (largest event time up to the line), window_start, too_late.
    Bad lines carry ``ok = false`` and nulls.
    """
    lines = (read_table(spark, base_dir, "text_lines")
             .where(F.col("channel") == F.lit("click")).select("line_id", "line"))
    parsed = parse_click_lines(lines)
    good = parsed.where(F.col("ok")).select("line_id", "user_name", "url", "event_ms")
    scanned = with_progress(good, "line_id", F.col("event_ms"), "__m", through="max_through",
                            rows_per_bucket=rows_per_bucket)
    wm = F.col("__m") - F.lit(delay_ms + 1)
    return (scanned.withColumn("wm", wm)
            .withColumn("window_start", floor_to(F.col("event_ms"), size_ms))
            .withColumn("too_late", too_late_for_window(F.col("wm"), F.col("window_start"),
                                                        size_ms, lateness_ms))
            .drop("__m"))


def late_click_counts(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                      **kw) -> DataFrame:
    """Clicks per url and 10 s window that arrived within the allowed lateness."""
    lines = late_click_lines(spark, base_dir, size_ms=size_ms, **kw)
    return (lines.where(~F.col("too_late")).groupBy("url", "window_start")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("url", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "clicks"))


def late_click_side_output(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Parsed click lines that came after their window's allowed lateness had passed."""
    lines = late_click_lines(spark, base_dir, **kw)
    return lines.where(F.col("too_late")).select("line_id", "user_name", "url", "event_ms", "wm")


def late_click_reconcile(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Per url: good lines, counted and too late; one row with null url counts bad lines."""
    lines = late_click_lines(spark, base_dir, **kw)
    per_url = lines.groupBy("url").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("too_late"), 1)).alias("counted"),
        F.count(F.when(F.col("too_late"), 1)).alias("too_late"))
    raw = (read_table(spark, base_dir, "text_lines")
           .where(F.col("channel") == F.lit("click")).select("line_id", "line"))
    bad = (parse_click_lines(raw).where(~F.col("ok"))
           .agg(F.count(F.lit(1)).alias("lines"))
           .select(F.lit(None).cast("string").alias("url"), "lines",
                   F.lit(0).cast("bigint").alias("counted"),
                   F.lit(0).cast("bigint").alias("too_late")))
    return per_url.unionByName(bad)


def allowed_lateness_updates(spark: SparkSession, base_dir: str, delay_ms: int = 2_000,
                             size_ms: int = 10_000, lateness_ms: int = 60_000,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every result of the late-click job: first firing of each window, then one
    correction per accepted late click (null ``emitted_after``: end of input).

    A window fires after the first line ``r``, at or after its first counted
    line, whose watermark reaches the window's last millisecond.  The first
    line whose watermark reaches a threshold is an as-of lookup into the
    running maximum (:func:`rillet.operators.timers.first_reaching`).
    """
    lines = materialize(late_click_lines(spark, base_dir, delay_ms=delay_ms, size_ms=size_ms,
                                         lateness_ms=lateness_ms,
                                         rows_per_bucket=rows_per_bucket))
    counted = lines.where(~F.col("too_late")).select("line_id", "url", "window_start")
    windows = counted.groupBy("url", "window_start").agg(F.min("line_id").alias("first_line"))
    # wm_after >= s + size - 1  <=>  max_through >= s + size + delay
    thr = (F.col("window_start") + F.lit(size_ms + delay_ms)).alias("thr")
    reach = first_reaching(lines, "line_id", "max_through", windows.select(thr), "thr", "q",
                           rows_per_bucket=rows_per_bucket)
    fired = (windows.withColumn("thr", F.col("window_start") + F.lit(size_ms + delay_ms))
             .join(reach, on="thr", how="left")
             .withColumn("fire_line", F.when(F.col("q").isNotNull(),
                                             F.greatest("first_line", "q")))
             .select("url", "window_start", "fire_line"))
    running_counts = running(counted, "line_id",
                             [Running("clicks", "count", F.lit(1))],
                             partition_by=["url", "window_start"],
                             rows_per_bucket=rows_per_bucket)
    tagged = running_counts.join(fired, on=["url", "window_start"], how="inner")
    at_fire = (tagged.where(F.col("fire_line").isNull()
                            | (F.col("line_id") <= F.col("fire_line")))
               .groupBy("url", "window_start", "fire_line")
               .agg(F.max("clicks").alias("clicks"))
               .select("url", "window_start", F.col("fire_line").alias("emitted_after"),
                       "clicks"))
    after = (tagged.where(F.col("line_id") > F.col("fire_line"))
             .select("url", "window_start", F.col("line_id").alias("emitted_after"), "clicks"))
    return at_fire.unionByName(after)


# ---------------------------------------------------------------- zero-delay stream results


def _stream_clicks(spark: SparkSession, base_dir: str, size_ms: int, slide_ms: int,
                   need: str, rows_per_bucket: int) -> DataFrame:
    clicks = read_table(spark, base_dir, "click_log").select(
        "offset_id", "user_name", "url", "event_ms")
    scanned = with_progress(clicks, "offset_id", F.col("event_ms"), "__m",
                            rows_per_bucket=rows_per_bucket)
    from rillet.operators.windows import assign_windows

    usable = scanned.where(F.col(need).isNotNull() & F.col("event_ms").isNotNull())
    win = assign_windows(usable, "event_ms", size_ms, slide_ms, end_col=None)
    wm = F.col("__m") - F.lit(1)
    return win.withColumn("dropped", too_late_for_window(wm, F.col("window_start"), size_ms))


def stream_top_urls_result(spark: SparkSession, base_dir: str, n: int = 2,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Final rows of the streaming top-url job (zero-delay watermark, late rows dropped)."""
    from rillet.plans.clicks import rank_urls

    win = _stream_clicks(spark, base_dir, 10_000, 5_000, "url", rows_per_bucket)
    counts = (win.where(~F.col("dropped")).groupBy("url", "window_start")
              .agg(F.count(F.lit(1)).alias("views"))
              .withColumn("window_end", F.col("window_start") + F.lit(10_000)))
    return rank_urls(counts, n)


def stream_unique_visitors_result(spark: SparkSession, base_dir: str,
                                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Final rows of the streaming distinct-visitor job: visitors and dropped rows per window."""
    win = _stream_clicks(spark, base_dir, 10_000, 10_000, "user_name", rows_per_bucket)
    per_user = win.groupBy("window_start", "user_name").agg(
        F.count(F.when(~F.col("dropped"), 1)).alias("kept"),
        F.count(F.when(F.col("dropped"), 1)).alias("lost"))
    return per_user.groupBy("window_start").agg(
        F.count(F.when(F.col("kept") > 0, 1)).alias("visitors"),
        F.sum("lost").cast("bigint").alias("dropped")).select(
        "window_start", (F.col("window_start") + F.lit(10_000)).alias("window_end"),
        "visitors", "dropped")


# Reference SQL (DuckDB) over views named after the tables.

_PRIOR = "OVER (ORDER BY offset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

WATERMARK_BOUNDED_AUDIT_SQL = f"""
SELECT offset_id, event_ms, wm, event_ms <= wm AS is_late FROM (
  SELECT offset_id, event_ms, max(event_ms) {_PRIOR} - 2001 AS wm FROM click_log)
"""

WATERMARK_PUNCTUATED_AUDIT_SQL = f"""
SELECT offset_id, user_name, event_ms, wm, event_ms <= wm AS is_late FROM (
  SELECT offset_id, user_name, event_ms,
         max(CASE WHEN user_name = 'crawler_0' THEN event_ms - 1 END) {_PRIOR} AS wm
  FROM click_log)
"""

WATERMARK_SOURCE_AUDIT_SQL = f"""
SELECT offset_id, event_ms, source_wm_ms, wm, event_ms <= wm AS is_late FROM (
  SELECT offset_id, event_ms, source_wm_ms, max(source_wm_ms) {_PRIOR} AS wm FROM click_log)
"""

WATERMARK_DELAY_SEARCH_SQL = f"""
WITH r AS (SELECT event_ms, max(event_ms) {_PRIOR} AS m FROM click_log WHERE event_ms IS NOT NULL),
s AS (SELECT m - (floor(event_ms / 10000) * 10000)::BIGINT - 10000 AS slack FROM r),
n AS (SELECT count(*) AS n FROM r),
ranked AS (SELECT slack, row_number() OVER (ORDER BY slack DESC) AS rn FROM s WHERE slack >= 0),
pick AS (SELECT coalesce((SELECT slack + 1 FROM ranked
                          WHERE rn = (SELECT floor(0.001 * n)::BIGINT + 1 FROM n)), 0) AS d)
SELECT 0.001::DOUBLE AS target,
       CASE WHEN d > 86400000 THEN NULL ELSE d END::BIGINT AS delay_ms,
       (SELECT count(*) FROM s WHERE slack >= least(d, 86400000))::BIGINT AS late_rows,
       (SELECT n FROM n)::BIGINT AS rows
FROM pick
"""

SENSOR_LATE_READINGS_SQL = """
WITH r AS (SELECT *, ts * 1000 AS e FROM sensor_readings WHERE ts IS NOT NULL),
w AS (SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 3001 AS wm,
             (floor(e / 10000) * 10000)::BIGINT AS window_start FROM r),
c AS (SELECT *, coalesce(wm >= window_start + 9999, false) AS late FROM w)
SELECT id, window_start, count(*) FILTER (WHERE NOT late) AS on_time,
       count(*) FILTER (WHERE late) AS late, (sum(vc) FILTER (WHERE NOT late))::BIGINT AS vc_sum
FROM c GROUP BY id, window_start
"""

_STEPS = """
steps AS (
  SELECT *, mb IS NULL OR e > mb AS rises, greatest(mb, e) AS mt FROM (
    SELECT *, max(e) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
    FROM src)),
nr AS (SELECT *, min(CASE WHEN rises THEN pos END)
                 OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_rise
       FROM steps),
rise_rows AS (SELECT pos AS rpos, mt AS rmt FROM steps WHERE rises)
"""

SENSOR_DEADLINE_TIMER_SQL = """
WITH src AS (SELECT seq AS pos, id, ts * 1000 AS e FROM sensor_readings WHERE ts IS NOT NULL),
""" + _STEPS + """,
q AS (SELECT min(pos) AS q FROM steps WHERE mt - 3001 >= 5000),
firsts AS (SELECT id, min(pos) AS first_seq FROM src GROUP BY id)
SELECT f.id, 5000::BIGINT AS deadline_ms, f.first_seq,
       CASE WHEN q.q IS NULL THEN NULL WHEN f.first_seq <= q.q THEN q.q ELSE nr.next_rise END
         AS fired_after_seq
FROM firsts f JOIN nr ON nr.pos = f.first_seq, q
"""

CLICK_EVENT_TIMERS_SQL = """
WITH src AS (SELECT offset_id AS pos, user_name, event_ms AS e FROM click_log
             WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
""" + _STEPS + """,
reg AS (SELECT nr.*, e + 10000 AS timer_ms FROM nr),
qt AS (SELECT reg.pos, rise_rows.rpos AS q FROM reg
       ASOF LEFT JOIN rise_rows ON rise_rows.rmt >= reg.timer_ms + 1),
f AS (SELECT reg.user_name, reg.timer_ms, reg.pos,
             CASE WHEN qt.q IS NULL THEN NULL WHEN reg.pos <= qt.q THEN qt.q
                  ELSE reg.next_rise END AS fired
      FROM reg JOIN qt USING (pos))
SELECT user_name, timer_ms, min(pos) AS registered_offset, fired AS fired_after_offset
FROM f GROUP BY user_name, timer_ms, fired
"""

CLICK_LINES_SQL = r"""
l AS (SELECT line_id, line,
             CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS f
      FROM text_lines WHERE channel = 'click'),
p AS (SELECT line_id, line, f,
             regexp_replace(coalesce(f[3], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
      FROM l),
p2 AS (SELECT *, len(f) >= 3 AND regexp_full_match(t3, '[+-]?[0-9]+')
                 AND TRY_CAST(t3 AS BIGINT) IS NOT NULL AS ok FROM p),
g AS (SELECT line_id,
             regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
             regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
             TRY_CAST(t3 AS BIGINT) AS event_ms FROM p2 WHERE ok),
w AS (SELECT *, max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND 1 PRECEDING) - 2001 AS wm,
             max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND CURRENT ROW) AS mt,
             (floor(event_ms / 10000) * 10000)::BIGINT AS window_start FROM g),
c AS (SELECT *, coalesce(wm >= window_start + 69999, false) AS too_late FROM w)
"""

LATE_CLICK_COUNTS_SQL = "WITH " + CLICK_LINES_SQL + """
SELECT url, window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS clicks
FROM c WHERE NOT too_late GROUP BY url, window_start
"""

LATE_CLICK_SIDE_OUTPUT_SQL = "WITH " + CLICK_LINES_SQL + """
SELECT line_id, user_name, url, event_ms, wm FROM c WHERE too_late
"""

LATE_CLICK_RECONCILE_SQL = "WITH " + CLICK_LINES_SQL + """
SELECT url, count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT too_late) AS counted,
       count(*) FILTER (WHERE too_late) AS too_late
FROM c GROUP BY url
UNION ALL
SELECT NULL, count(*)::BIGINT, 0::BIGINT, 0::BIGINT FROM p2 WHERE NOT ok
"""

ALLOWED_LATENESS_UPDATES_SQL = "WITH " + CLICK_LINES_SQL + """,
cnt AS (SELECT line_id, url, window_start,
               count(*) OVER (PARTITION BY url, window_start ORDER BY line_id) AS clicks
        FROM c WHERE NOT too_late),
win AS (SELECT url, window_start, min(line_id) AS first_line FROM cnt GROUP BY url, window_start),
fire AS (SELECT url, window_start,
                CASE WHEN q IS NULL THEN NULL ELSE greatest(first_line, q) END AS fire_line
         FROM (SELECT *, (SELECT min(line_id) FROM c WHERE c.mt >= win.window_start + 12000) AS q
               FROM win))
SELECT f.url, f.window_start, f.fire_line AS emitted_after,
       (SELECT count(*) FROM cnt WHERE cnt.url = f.url AND cnt.window_start = f.window_start
          AND (f.fire_line IS NULL OR cnt.line_id <= f.fire_line))::BIGINT AS clicks
FROM fire f
UNION ALL
SELECT cnt.url, cnt.window_start, cnt.line_id, cnt.clicks::BIGINT FROM cnt
JOIN fire f ON cnt.url = f.url AND cnt.window_start = f.window_start
WHERE cnt.line_id > f.fire_line
"""

_STREAM_CLICKS = f"""
r AS (SELECT *, max(event_ms) {_PRIOR} - 1 AS wm FROM click_log)
"""

STREAM_TOP_URLS_SQL = "WITH " + _STREAM_CLICKS + """,
c AS (SELECT url, wm, (floor(event_ms / 5000) * 5000)::BIGINT AS ws FROM r
      WHERE url IS NOT NULL AND event_ms IS NOT NULL
      UNION ALL
      SELECT url, wm, (floor(event_ms / 5000) * 5000 - 5000)::BIGINT FROM r
      WHERE url IS NOT NULL AND event_ms IS NOT NULL),
k AS (SELECT url, ws, count(*)::BIGINT AS views FROM c
      WHERE NOT coalesce(wm >= ws + 9999, false) GROUP BY url, ws),
rk AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rank FROM k)
SELECT ws AS window_start, ws + 10000 AS window_end, rank::INTEGER AS rank, url, views
FROM rk WHERE rank <= 2
"""

STREAM_UNIQUE_VISITORS_SQL = "WITH " + _STREAM_CLICKS + """,
c AS (SELECT user_name, (floor(event_ms / 10000) * 10000)::BIGINT AS ws,
             coalesce(wm >= (floor(event_ms / 10000) * 10000)::BIGINT + 9999, false) AS dropped
      FROM r WHERE user_name IS NOT NULL AND event_ms IS NOT NULL)
SELECT ws AS window_start, ws + 10000 AS window_end,
       count(DISTINCT user_name) FILTER (WHERE NOT dropped)::BIGINT AS visitors,
       count(*) FILTER (WHERE dropped)::BIGINT AS dropped
FROM c GROUP BY ws
"""
