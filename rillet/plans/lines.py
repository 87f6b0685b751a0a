"""Jobs over the raw line feed: parsing with quarantine, tokenizing, word
counts, a caller's table function, and sensor lines reduced per arrival window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from rillet.functions.text import split_fields, tokens_with_length
from rillet.functions.timefmt import floor_to
from rillet.functions.udfs import register_table_function
from rillet.sources.lines import parse_click_lines, parse_sensor_lines
from rillet.sources.sinks import AUTO, resolve, write_table, write_tagged
from rillet.sources.tables import read_table


def channel_lines(spark: SparkSession, base_dir: str, channel: str) -> DataFrame:
    """Lines of one channel of the feed."""
    return (read_table(spark, base_dir, "text_lines")
            .where(F.col("channel") == F.lit(channel)))


def _land(parsed: DataFrame, columns: list[str], sink: str | None, job: str) -> DataFrame:
    """The good lines of ``parsed``; with ``sink`` these and the bad ones are written there in one pass.

    Good lines go to the folder ``tag=good`` with ``columns``, bad ones to ``tag=bad`` with their text.
    """
    path = resolve(parsed, sink, job)
    if path:
        tag = F.when(F.col("ok"), "good").otherwise("bad").alias("tag")
        text = F.when(~F.col("ok"), F.col("line")).alias("line")
        parsed = write_tagged(parsed.select("line_id", *columns, text, tag), path).withColumn("ok", F.col("tag") == "good")
    return parsed.where("ok").select("line_id", *columns)


def ingest_sensor_lines(spark: SparkSession, base_dir: str, sink: str | None = AUTO) -> DataFrame:
    """Typed readings from ``id,ts,vc`` lines; malformed lines go to the quarantine, ``tag=bad`` in ``sink``."""
    return _land(parse_sensor_lines(channel_lines(spark, base_dir, "sensor")), ["id", "ts", "vc"], sink, "ingest_sensor_lines")


def ingest_click_lines(spark: SparkSession, base_dir: str, sink: str | None = AUTO) -> DataFrame:
    """Typed clicks from ``user url event_ms`` lines; malformed lines go to the quarantine, ``tag=bad`` in ``sink``."""
    return _land(parse_click_lines(channel_lines(spark, base_dir, "click")), ["user_name", "url", "event_ms"], sink,
                 "ingest_click_lines")


def word_tokens(lines: DataFrame, keep_empty_lines: bool = False) -> DataFrame:
    """One row per token: line_id, pos (1-based), word, length (code points).

    With ``keep_empty_lines`` a line without tokens keeps one row of nulls
    (a left lateral join); otherwise it gives no row (a cross lateral join).
    """
    explode = F.posexplode_outer if keep_empty_lines else F.posexplode
    return lines.select("line_id", explode(tokens_with_length(F.col("line")))
                        .alias("p", "t")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("t.word").alias("word"),
        F.col("t.length").cast("int").alias("length"))


def socket_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total occurrences of every word of the free-text feed (case-sensitive, exact)."""
    tokens = channel_lines(spark, base_dir, "words").select(
        F.explode(split_fields(F.col("line"), " ")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_lines_cross_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line joined with its tokens; lines without tokens disappear."""
    return word_tokens(channel_lines(spark, base_dir, "words"))


def tokenize_lines_left_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line joined with its tokens; a line without tokens keeps one null row."""
    return word_tokens(channel_lines(spark, base_dir, "words"), keep_empty_lines=True)


@udtf(returnType="pos int, word string, length int", useArrow=True)
class SplitWords:
    """Example caller table function: a line's space-separated tokens with their lengths."""

    def eval(self, line: str):
        if line is None:
            return
        if line == "":
            tokens = [""]
        else:
            body = line.rstrip(" ")
            tokens = body.split(" ") if body else []
        for i, word in enumerate(tokens, 1):
            yield i, word, len(word)


def table_udf_split(spark: SparkSession, base_dir: str, name: str = "split_words",
                    fn=SplitWords) -> DataFrame:
    """A caller's table function registered by name and joined laterally in SQL."""
    register_table_function(spark, name, fn)
    channel_lines(spark, base_dir, "words").select("line_id", "line") \
        .createOrReplaceTempView("word_lines")
    return spark.sql(f"""
        SELECT t.line_id, s.pos, s.new_word, s.new_length
        FROM word_lines t, LATERAL {name}(t.line) AS s(pos, new_word, new_length)""")


def sensor_line_window_reduce(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                              quarantine: str | None = None) -> DataFrame:
    """Parse sensor lines and reduce each sensor's readings per 10 s arrival window
    to the last arrival's ts (largest line_id) and the 64-bit vc sum."""
    parsed = parse_sensor_lines(channel_lines(spark, base_dir, "sensor"))
    if quarantine:
        write_table(parsed.where(~F.col("ok")).select("line_id", "line"), quarantine)
    good = parsed.where(F.col("ok"))
    return (good.select("id", floor_to(F.col("received_ms"), size_ms).alias("window_start"),
                        "line_id", "ts", F.col("vc").cast("bigint").alias("vc"))
            .groupBy("id", "window_start").agg(F.max_by("ts", "line_id").alias("ts"),
                                               F.sum("vc").alias("vc_sum"))
            .select("id", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                    "ts", "vc_sum"))


# Reference SQL (DuckDB) over views named after the tables.

_TOKENS = """
WITH l AS (SELECT line_id,
                  CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks
           FROM text_lines WHERE channel = 'words')
"""

TOKENIZE_LINES_CROSS_LATERAL_SQL = _TOKENS + """
SELECT line_id, i::INTEGER AS pos, toks[i] AS word, length(toks[i])::INTEGER AS length
FROM l, range(1, len(toks) + 1) r(i)
"""

TOKENIZE_LINES_LEFT_LATERAL_SQL = TOKENIZE_LINES_CROSS_LATERAL_SQL + """
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM l WHERE len(toks) = 0
"""

TABLE_UDF_SPLIT_SQL = _TOKENS + """
SELECT line_id, i::INTEGER AS pos, toks[i] AS new_word, length(toks[i])::INTEGER AS new_length
FROM l, range(1, len(toks) + 1) r(i)
"""

SOCKET_WORD_COUNT_SQL = _TOKENS + """
SELECT toks[i] AS word, count(*)::BIGINT AS count
FROM l, range(1, len(toks) + 1) r(i) GROUP BY 1
"""

_SENSOR_LINES = """
WITH l AS (SELECT line_id, line, received_ms,
                  CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ','), ',') END AS f
           FROM text_lines WHERE channel = 'sensor'),
p AS (SELECT *, len(f) >= 3 AND regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+')
                AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+')
                AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS ok FROM l)
"""

INGEST_SENSOR_LINES_SQL = _SENSOR_LINES + """
SELECT line_id, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc
FROM p WHERE ok
"""

SENSOR_LINE_WINDOW_REDUCE_SQL = _SENSOR_LINES + """
SELECT f[1] AS id, (floor(received_ms / 10000) * 10000)::BIGINT AS window_start,
       (floor(received_ms / 10000) * 10000 + 10000)::BIGINT AS window_end,
       arg_max(TRY_CAST(f[2] AS BIGINT), line_id) AS ts,
       sum(TRY_CAST(f[3] AS INTEGER)::BIGINT)::BIGINT AS vc_sum
FROM p WHERE ok GROUP BY 1, 2, 3
"""

INGEST_CLICK_LINES_SQL = r"""
WITH l AS (SELECT line_id,
                  CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS f
           FROM text_lines WHERE channel = 'click'),
p AS (SELECT line_id, f,
             regexp_replace(coalesce(f[3], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
      FROM l)
SELECT line_id, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
       TRY_CAST(t3 AS BIGINT) AS event_ms
FROM p WHERE len(f) >= 3 AND regexp_full_match(t3, '[+-]?[0-9]+')
  AND TRY_CAST(t3 AS BIGINT) IS NOT NULL
"""
