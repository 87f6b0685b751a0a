"""Streaming click jobs whose watermark advances row by row.

Spark's own watermark moves once per micro-batch.  These jobs need the
watermark in force before every single row (the largest earlier event time
minus a delay), so each micro-batch is handled in ``foreachBatch``:

* the largest event time of all earlier batches is carried in the commit
  record of the state table;
* inside the batch a running maximum over the arrival order gives each row's
  watermark (:mod:`rillet.operators.ordered`), and rows are classified;
* partial results of windows that may still change are carried as state,
  windows the watermark has closed are appended to the result table;
* at the end of the available input every remaining window closes; what that
  gives is a version of a table of its own, which a later run replaces.

Outputs and state are written once per batch id (:mod:`rillet.streaming.state`);
a replayed batch writes a new attempt and readers take one attempt per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to
from rillet.operators.lateness import too_late_for_window
from rillet.operators.ordered import Running, running
from rillet.operators.timers import first_reaching
from rillet.operators.windows import assign_windows, counts_at_ticks
from rillet.plans.clicks import rank_urls
from rillet.plans.watermarks import CLICK_LINES_SQL
from rillet.session import job_dir, stable_key
from rillet.sources.lines import parse_click_lines
from rillet.sources.tables import stream_table
from rillet.streaming.runner import run_batches
from rillet.streaming.state import VersionedTable


def batch_max(df: DataFrame, col: str, previous: int | None) -> int | None:
    """The larger of ``previous`` and the largest ``col`` of ``df`` (None if neither)."""
    top = df.agg(F.max(col).alias("m")).first()["m"]
    values = [v for v in (previous, top) if v is not None]
    return max(values) if values else None


def with_row_watermark(batch: DataFrame, order_col: str, event_col: str,
                       carried: int | None, delay_ms: int) -> DataFrame:
    """Add ``wm``: the watermark before each row of the batch, earlier batches included."""
    scanned = running(batch, order_col, [Running("__m", "max", F.col(event_col))],
                      inclusive=False)
    before = F.greatest(F.col("__m"), F.lit(carried).cast("bigint"))
    return scanned.withColumn("wm", before - F.lit(delay_ms + 1)).drop("__m")


def with_rest(result: VersionedTable, folder: str, latest: int | None, rest: DataFrame) -> DataFrame:
    """All of ``result`` and ``rest``, what the end of input adds to it after micro-batch ``latest``.

    ``rest`` is written to ``at_end`` in the job's folder; only its newest version counts,
    as windows that were open in an earlier run may have closed since.
    """
    at_end = VersionedTable(result.spark, os.path.join(folder, "at_end"), result.schema)
    if latest != at_end.latest_id():
        at_end.write(rest, latest)
    return result.read_all().drop("batch").unionByName(at_end.read(latest))


def stream_top_urls(spark: SparkSession, base_dir: str, n: int = 2, folder: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Top urls per 10 s window sliding by 5 s from the click stream, zero-delay watermark.

    A click is left out of a window whose end the watermark had already passed
    when the click arrived.  Closed windows are ranked and appended once.
    """
    folder = folder or job_dir(spark, "stream_top_urls", stable_key(base_dir, str(n)))
    # The open windows' counts; their commit records carry the largest event time.
    open_counts = VersionedTable(spark, os.path.join(folder, "open"),
                                 "window_start bigint, url string, views bigint")
    result = VersionedTable(spark, os.path.join(folder, "result"),
                            "window_start bigint, window_end bigint, rank int, url string, "
                            "views bigint")

    def rank(counts: DataFrame) -> DataFrame:
        return rank_urls(counts.withColumn("window_end", F.col("window_start") + 10_000), n)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = open_counts.meta_before(batch_id)
        rows = batch.select("offset_id", "url", "event_ms")
        marked = with_row_watermark(rows, "offset_id", "event_ms", prev, 0).persist()
        usable = marked.where(F.col("url").isNotNull() & F.col("event_ms").isNotNull())
        win = assign_windows(usable, "event_ms", 10_000, 5_000, end_col=None)
        kept = (win.where(~too_late_for_window(F.col("wm"), F.col("window_start"), 10_000))
                .groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("views")))
        merged = (open_counts.read_before(batch_id).unionByName(kept)
                  .groupBy("window_start", "url").agg(F.sum("views").cast("bigint")
                                                      .alias("views"))).persist()
        new_max = batch_max(marked, "event_ms", prev)
        closed = (F.col("window_start") + 9_999 <= F.lit(new_max) - 1) if new_max is not None \
            else F.lit(False)
        result.write(rank(merged.where(closed)), batch_id)
        open_counts.write(merged.where(~closed), batch_id, meta=new_max)
        merged.unpersist()
        marked.unpersist()

    run_batches(stream_table(spark, base_dir, "click_log", max_files_per_trigger),
                folder, process)
    latest = open_counts.latest_id()
    return with_rest(result, folder, latest, rank(open_counts.read(latest)))


def stream_url_early_counts(spark: SparkSession, base_dir: str, size_ms: int = 10_000, tick_ms: int = 1_000,
                            folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks so far per url at every ``tick_ms`` of each window, zero-delay watermark.

    A tick's counts are appended once the watermark passes it and never
    corrected: a click that arrives later counts from the next open tick on.
    """
    folder = folder or job_dir(spark, "url_early_counts", stable_key(base_dir, str(size_ms), str(tick_ms)))
    # Clicks of open windows by the first tick that counts them.
    counts = VersionedTable(spark, os.path.join(folder, "open"),
                            "url string, window_start bigint, first_tick bigint, n bigint")
    result = VersionedTable(spark, os.path.join(folder, "result"),
                            "url string, window_start bigint, window_end bigint, tick_ms bigint, clicks bigint")
    window_end = F.col("window_start") + size_ms

    def ticks(open_counts: DataFrame, after: int | None, through: int | None = None) -> DataFrame:
        """Counts at the ticks above ``after``, up to ``through`` if given."""
        last = floor_to(window_end, tick_ms)
        each = counts_at_ticks(open_counts, ["url"], "first_tick", "n", last, tick_ms).select(
            "url", "window_start", window_end.alias("window_end"), "tick_ms", "clicks")
        for bound, kept in ((after, F.col("tick_ms") > after), (through, F.col("tick_ms") <= through)):
            each = each if bound is None else each.where(kept)
        return each

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = counts.meta_before(batch_id)
        marked = with_row_watermark(batch.select("offset_id", "url", "event_ms"), "offset_id", "event_ms",
                                    prev, 0).persist()
        first = floor_to(F.greatest("event_ms", F.col("wm") + 1), tick_ms) + tick_ms
        new = (marked.where("url is not null and event_ms is not null")
               .groupBy("url", floor_to(F.col("event_ms"), size_ms).alias("window_start"), first.alias("first_tick"))
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("first_tick") <= window_end))
        merged = (counts.read_before(batch_id).unionByName(new).groupBy("url", "window_start", "first_tick")
                  .agg(F.sum("n").alias("n"))).persist()
        largest = batch_max(marked, "event_ms", prev)
        # The watermark is the largest event time less 1, and a tick is due 1 ms before its end.
        result.write(merged.limit(0).selectExpr("url", "window_start", "n as window_end", "n as tick_ms", "n as clicks")
                     if largest is None else ticks(merged, prev, largest), batch_id)
        counts.write(merged if largest is None else merged.where(window_end > largest), batch_id, meta=largest)
        merged.unpersist()
        marked.unpersist()

    run_batches(stream_table(spark, base_dir, "click_log", max_files_per_trigger), folder, process)
    latest = counts.latest_id()
    rest = ticks(counts.read(latest), None if latest is None else counts.meta_before(latest + 1))
    return with_rest(result, folder, latest, rest)


STREAM_URL_EARLY_COUNTS_SQL = """
WITH r AS (SELECT url, event_ms, event_ms - event_ms % 10000 AS window_start,
                  max(event_ms) OVER (ORDER BY offset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
           FROM click_log),
t AS (SELECT *, window_start + 1000 * unnest(range(1, 11)) AS tick_ms FROM r
      WHERE url IS NOT NULL AND event_ms IS NOT NULL)
SELECT url, window_start, window_start + 10000 AS window_end, tick_ms, count(*) AS clicks
FROM t WHERE event_ms < tick_ms AND (wm IS NULL OR wm < tick_ms - 1) GROUP BY ALL
"""


def stream_unique_visitors(spark: SparkSession, base_dir: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct users per 10 s tumbling window from the click stream, zero-delay watermark.

    Each window's row is appended when the watermark closes it; clicks that
    arrive for a closed window are counted as dropped.
    """
    folder = folder or job_dir(spark, "stream_unique_visitors", stable_key(base_dir))
    open_users = VersionedTable(spark, os.path.join(folder, "open"),
                                "window_start bigint, user_name string")
    dropped = VersionedTable(spark, os.path.join(folder, "dropped"),
                             "window_start bigint, dropped bigint")
    result = VersionedTable(spark, os.path.join(folder, "result"),
                            "window_start bigint, visitors bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = open_users.meta_before(batch_id)
        rows = batch.select("offset_id", "user_name", "event_ms")
        marked = with_row_watermark(rows, "offset_id", "event_ms", prev, 0).persist()
        usable = (marked.where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())
                  .withColumn("window_start", floor_to(F.col("event_ms"), 10_000))
                  .withColumn("late", too_late_for_window(F.col("wm"), F.col("window_start"),
                                                          10_000))).persist()
        dropped.write(usable.where(F.col("late")).groupBy("window_start")
                      .agg(F.count(F.lit(1)).alias("dropped")), batch_id)
        users = (open_users.read_before(batch_id)
                 .unionByName(usable.where(~F.col("late")).select("window_start", "user_name"))
                 .distinct()).persist()
        new_max = batch_max(marked, "event_ms", prev)
        closed = (F.col("window_start") + 9_999 <= F.lit(new_max) - 1) if new_max is not None \
            else F.lit(False)
        result.write(users.where(closed).groupBy("window_start")
                     .agg(F.count(F.lit(1)).alias("visitors")), batch_id)
        open_users.write(users.where(~closed), batch_id, meta=new_max)
        users.unpersist()
        usable.unpersist()
        marked.unpersist()

    run_batches(stream_table(spark, base_dir, "click_log", max_files_per_trigger),
                folder, process)
    latest = open_users.latest_id()
    visitors = with_rest(result, folder, latest, open_users.read(latest).groupBy("window_start")
                         .agg(F.count(F.lit(1)).alias("visitors")))
    losses = dropped.read_all().groupBy("window_start").agg(F.sum("dropped").alias("dropped"))
    return (visitors.join(losses, on="window_start", how="full_outer")
            .select("window_start", (F.col("window_start") + 10_000).alias("window_end"),
                    F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"),
                    F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped")))


def late_click_counts_stream(spark: SparkSession, base_dir: str, delay_ms: int = 2_000,
                             size_ms: int = 10_000, lateness_ms: int = 60_000,
                             folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Click lines from the feed counted per url and window with allowed lateness.

    Per micro-batch: bad lines go to the quarantine, too-late clicks unchanged to
    the side output, and every window whose count changed gets an updated row
    in the result table.  Windows past their lateness leave the state.
    """
    folder = folder or job_dir(spark, "late_click_counts",
                               stable_key(base_dir, str(delay_ms), str(size_ms), str(lateness_ms)))
    quarantine = VersionedTable(spark, os.path.join(folder, "quarantine"),
                                "line_id bigint, line string")
    side = VersionedTable(spark, os.path.join(folder, "too_late"),
                          "line_id bigint, user_name string, url string, event_ms bigint, "
                          "wm bigint")
    open_counts = VersionedTable(spark, os.path.join(folder, "open"),
                                 "url string, window_start bigint, clicks bigint")
    updates = VersionedTable(spark, os.path.join(folder, "updates"),
                             "url string, window_start bigint, clicks bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(batch.where(F.col("channel") == F.lit("click")))
        quarantine.write(parsed.where(~F.col("ok")).select("line_id", "line"), batch_id)
        good = parsed.where(F.col("ok")).select("line_id", "user_name", "url", "event_ms")
        prev = open_counts.meta_before(batch_id)
        marked = (with_row_watermark(good, "line_id", "event_ms", prev, delay_ms)
                  .withColumn("window_start", floor_to(F.col("event_ms"), size_ms))).persist()
        late = too_late_for_window(F.col("wm"), F.col("window_start"), size_ms, lateness_ms)
        side.write(marked.where(late), batch_id)
        counted = (marked.where(~late).groupBy("url", "window_start")
                   .agg(F.count(F.lit(1)).alias("clicks")))
        merged = (open_counts.read_before(batch_id).unionByName(counted)
                  .groupBy("url", "window_start").agg(F.sum("clicks").cast("bigint")
                                                      .alias("clicks")))
        changed = merged.join(counted.select("url", "window_start"),
                              on=["url", "window_start"], how="left_semi")
        updates.write(changed, batch_id)
        new_max = batch_max(marked, "event_ms", prev)
        done = (F.lit(new_max) - delay_ms - 1 >= F.col("window_start") + size_ms - 1
                + lateness_ms) if new_max is not None else F.lit(False)
        open_counts.write(merged.where(~done), batch_id, meta=new_max)
        marked.unpersist()

    run_batches(stream_table(spark, base_dir, "text_lines", max_files_per_trigger),
                folder, process)
    latest = updates.read_all().groupBy("url", "window_start").agg(
        F.max_by("clicks", "batch").alias("clicks"))
    return latest.select("url", "window_start",
                         (F.col("window_start") + size_ms).alias("window_end"), "clicks")


def late_click_updates_stream(spark: SparkSession, base_dir: str, delay_ms: int = 2_000, size_ms: int = 10_000,
                              lateness_ms: int = 60_000, folder: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Every result of the late-click job as lines land: each window's first count, then one per late click.

    A window first counts once the watermark has passed it.  Columns: url, window_start,
    revision (0 for the first result), clicks so far and wm_ms, the watermark that the
    line behind the result left.  The state is one row per open window: its clicks and
    how many results it has given.  Windows without a result when the input ends are
    returned with a null wm_ms, and go on as they were in a later run.  Bad lines and
    clicks past the allowed lateness have tables of their own.
    """
    folder = folder or job_dir(spark, "late_click_updates",
                               stable_key(base_dir, str(delay_ms), str(size_ms), str(lateness_ms)))
    window = ["url", "window_start"]
    quarantine = VersionedTable(spark, os.path.join(folder, "quarantine"), "line_id bigint, line string")
    side = VersionedTable(spark, os.path.join(folder, "too_late"), "line_id bigint, user_name string, url string, event_ms bigint")
    open_windows = VersionedTable(spark, os.path.join(folder, "open"), "url string, window_start bigint, clicks bigint, results int")
    updates = VersionedTable(spark, os.path.join(folder, "updates"),
                             "url string, window_start bigint, revision int, clicks bigint, wm_ms bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(batch.where(F.col("channel") == "click")).persist()
        quarantine.write(parsed.where("not ok").select("line_id", "line"), batch_id)
        before = open_windows.meta_before(batch_id)
        good = parsed.where("ok").select("line_id", "user_name", "url", "event_ms")
        lines = (with_row_watermark(good, "line_id", "event_ms", before, delay_ms)
                 .withColumn("window_start", floor_to(F.col("event_ms"), size_ms))
                 .withColumn("wm_ms", F.greatest("wm", F.col("event_ms") - delay_ms - 1))).persist()
        too_late = too_late_for_window(F.col("wm"), F.col("window_start"), size_ms, lateness_ms)
        side.write(lines.where(too_late), batch_id)

        counted = running(lines.where(~too_late).select("line_id", "wm_ms", *window), "line_id",
                          [Running("nth", "count", F.lit(1))], partition_by=window).persist()
        due = F.col("window_start") + size_ms - 1
        windows = (open_windows.read_before(batch_id).withColumn("new", F.lit(0))
                   .unionByName(counted.groupBy(*window).agg(F.max("nth").alias("new"))
                                .select("*", F.lit(0).alias("clicks"), F.lit(0).alias("results")))
                   .groupBy(*window).agg(*[F.sum(c).alias(c) for c in ("clicks", "results", "new")])
                   .withColumn("due", due)).persist()
        reached = first_reaching(lines, "line_id", "wm_ms", windows.where("results = 0").select("due"), "due", "due_line")
        # The first result follows the line that passes the window, or its first click if that comes later.
        at_due = reached.join(lines.select(F.col("line_id").alias("due_line"), F.col("wm_ms").alias("due_wm")), "due_line")
        state = windows.join(at_due, "due", "left").persist()
        clicks = counted.join(state, window).withColumn("counts_at_first", F.when(
            F.col("results") == 0, (F.col("line_id") <= F.col("due_line")) | ((F.col("nth") == 1) & (F.col("clicks") == 0))).otherwise(False))
        first = (state.where("results = 0 and due_line is not null")
                 .join(clicks.where("counts_at_first").groupBy(*window).agg(
                     F.max("nth").alias("through"), F.min("wm_ms").alias("first_wm")), window, "left")
                 .select(*window, F.lit(0).alias("revision"), F.coalesce("through", F.lit(0)).alias("through"),
                         (F.col("clicks") + F.coalesce("through", F.lit(0))).alias("clicks"),
                         F.when(F.col("clicks") > 0, F.col("due_wm")).otherwise(F.greatest("due_wm", "first_wm")).alias("wm_ms"))).persist()
        later = (clicks.join(first.select(*window, "through"), window, "left")
                 .where((F.col("results") > 0) | (F.col("nth") > F.col("through")))
                 .select(*window, (F.col("results") + F.col("nth") - F.when(F.col("results") > 0, 1).otherwise(F.col("through")))
                         .cast("int").alias("revision"), (F.col("clicks") + F.col("nth")).alias("clicks"), "wm_ms"))
        updates.write(first.drop("through").unionByName(later), batch_id)

        largest = batch_max(lines, "event_ms", before)
        given = F.when(F.col("results") > 0, F.col("results") + F.col("new")).otherwise(
            F.coalesce(1 + F.col("new") - F.col("through"), F.lit(0)))
        kept = windows.join(first.select(*window, "through"), window, "left").select(
            *window, (F.col("clicks") + F.col("new")).alias("clicks"), given.cast("int").alias("results"))
        if largest is not None:
            kept = kept.where(F.col("window_start") + size_ms - 1 + lateness_ms > largest - delay_ms - 1)
        open_windows.write(kept, batch_id, meta=largest)
        for frame in (first, state, windows, counted, lines, parsed):
            frame.unpersist()

    run_batches(stream_table(spark, base_dir, "text_lines", max_files_per_trigger), folder, process)
    latest = open_windows.latest_id()
    pending = open_windows.read(latest).where("results = 0").select(
        *window, F.lit(0).alias("revision"), "clicks", F.lit(None).cast("bigint").alias("wm_ms"))
    return with_rest(updates, folder, latest, pending)


LATE_CLICK_UPDATES_SQL = "WITH " + CLICK_LINES_SQL + """,
counted AS (SELECT line_id, url, window_start, mt - 2001 AS wm_after,
                   count(*) OVER (PARTITION BY url, window_start ORDER BY line_id) AS clicks
            FROM c WHERE NOT too_late),
passing AS (SELECT mt, min(line_id) AS line_id FROM c GROUP BY mt),
due AS (SELECT w.*, CASE WHEN p.line_id IS NOT NULL THEN greatest(w.first_line, p.line_id) END AS due_line
        FROM (SELECT url, window_start, min(line_id) AS first_line FROM counted GROUP BY ALL) w
        ASOF LEFT JOIN passing p ON w.window_start + 12000 <= p.mt),
results AS (SELECT url, window_start, max(k.clicks) AS clicks, due_line AS line_id
            FROM due JOIN counted k USING (url, window_start) WHERE due_line IS NULL OR k.line_id <= due_line GROUP BY ALL
            UNION ALL
            SELECT url, window_start, k.clicks, k.line_id FROM due JOIN counted k USING (url, window_start)
            WHERE k.line_id > due_line)
SELECT url, window_start, (row_number() OVER (PARTITION BY url, window_start ORDER BY clicks) - 1)::INTEGER AS revision,
       clicks::BIGINT AS clicks, c.mt - 2001 AS wm_ms
FROM results r LEFT JOIN (SELECT line_id, mt FROM c) c USING (line_id)
"""
