"""Column functions: string hash, line splitting, field parsing, time formatting."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.hashing import string_hash, string_hash_py
from rillet.functions.text import integer_field, split_fields, trim_control
from rillet.functions.timefmt import utc_day, utc_text
from rillet.sources.lines import parse_click_lines, parse_sensor_lines


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_hash_examples(spark):
    values = ["s1", "s2", "s3", "", "purchase", "\U0001F600", None]
    got = [r[0] for r in _one_column(spark, values).select(string_hash(F.col("v"))).collect()]
    assert got == [3614, 3615, 3616, 0, 1743324417, 1772899, None]
    assert [string_hash_py(v) for v in values] == got


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_hash_native_equals_python(spark, values):
    got = [r[0] for r in _one_column(spark, values).select(string_hash(F.col("v"))).collect()]
    assert got == [string_hash_py(v) for v in values]


def _java_split(line: str) -> list[str]:
    # String.split(" ") semantics: trailing empty strings removed; "" -> [""].
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_examples(spark):
    lines = ["a  b ", "", " ", "hello word hi", " lead", "x"]
    got = [r[0] for r in _one_column(spark, lines)
           .select(split_fields(F.col("v"), " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["hello", "word", "hi"], ["", "lead"], ["x"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "é", "\U0001F600", ","]),
                        max_size=12), min_size=1, max_size=30))
def test_split_matches_java_rule(spark, lines):
    got = [r[0] for r in _one_column(spark, lines)
           .select(split_fields(F.col("v"), " ")).collect()]
    assert got == [_java_split(line) for line in lines]


def test_integer_fields_and_trim(spark):
    values = ["5", "+5", "-12", " 5", "5 ", "1.5", "", "99999999999999999999", "0007", "5\n"]
    got = [r[0] for r in _one_column(spark, values)
           .select(integer_field(F.col("v"), "bigint")).collect()]
    assert got == [5, 5, -12, None, None, None, None, None, 7, None]
    trimmed = [r[0] for r in _one_column(spark, ["\t a \t", "b", "  "])
               .select(trim_control(F.col("v"))).collect()]
    assert trimmed == ["a", "b", ""]


def test_parse_lines(spark):
    # Made-up feed lines covering good, extra-field, spaced and broken cases.
    sensor = spark.createDataFrame(
        [(1, "s1,10,5"), (2, "s1,10,5,extra"), (3, "s1, 10,5"), (4, "s1,10"), (5, ""),
         (6, ",10,5"), (7, "s2,10,99999999999"), (8, "s3,-4,+7,,")],
        "line_id bigint, line string")
    got = {r.line_id: (r.ok, r.id, r.ts, r.vc) for r in parse_sensor_lines(sensor).collect()}
    assert got[1] == (True, "s1", 10, 5)
    assert got[2] == (True, "s1", 10, 5)
    assert got[3][0] is False and got[4][0] is False and got[5][0] is False
    assert got[6] == (True, "", 10, 5)
    assert got[7][0] is False
    assert got[8] == (True, "s3", -4, 7)
    clicks = spark.createDataFrame(
        [(1, "Mary ./home 1000"), (2, "Mary\t ./home  1000"), (3, "Bob ./cart 2.5"),
         (4, "Bob ./cart"), (5, "Al ./fav 7 extra"), (6, " Cy ./x \t9")],
        "line_id bigint, line string")
    got = {r.line_id: (r.ok, r.user_name, r.url, r.event_ms)
           for r in parse_click_lines(clicks).collect()}
    assert got[1] == (True, "Mary", "./home", 1000)
    # Split at single spaces: the third field is empty, so the line is bad.
    assert got[2][0] is False
    assert got[3][0] is False and got[4][0] is False
    assert got[5] == (True, "Al", "./fav", 7)
    # A leading space gives an empty first field, so the third field is the url.
    assert got[6][0] is False


def test_time_text(spark):
    df = _one_column(spark, [0, 1_773_532_800_123, -1], "bigint")
    got = [tuple(r) for r in df.select(utc_day(F.col("v")), utc_text(F.col("v"))).collect()]
    assert got == [("1970-01-01", "1970-01-01 00:00:00.000"),
                   ("2026-03-15", "2026-03-15 00:00:00.123"),
                   ("1969-12-31", "1969-12-31 23:59:59.999")]


def test_split_keeps_spaces_before_a_final_newline(spark):
    got = [r[0] for r in _one_column(spark, ["a b \n", "x  ", "p\n  "])
           .select(split_fields(F.col("v"), " ")).collect()]
    assert got == [["a", "b", "\n"], ["x"], ["p\n"]]


def test_process_windows_takes_any_function(spark):
    """Whole windows in order; functions may give no row or several, and need not read all rows."""
    from rillet.functions.udfs import process_windows

    rows = spark.createDataFrame([("a", 0, 3, None), ("a", 0, 1, 5), ("a", 0, 2, 7), ("a", 10, 4, 1), (None, 0, 9, 2)],
                                 "k string, start long, seq long, v int")

    def two_first(key, start, members):
        if start == 0:
            yield key, start, next(members)[1]
            yield key, start, sum(1 for _ in members)

    found = process_windows(rows, ["k", "start"], ["seq"], two_first, "k string, start long, n long").collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 0, 5), ("a", 0, 2), (None, 0, 2), (None, 0, 0)], key=str)
