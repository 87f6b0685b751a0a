"""Running aggregates cut into ranges equal a plain sequential scan."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, running
from rillet.operators.sequences import first_follower


def _data(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; values have nulls and ties.
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append((i * 7 + rnd.randint(0, 3) * 0 + 1, key, value))
    rnd.shuffle(rows)
    return rows


def _expected(rows, how, inclusive, descending, keyed):
    ordered = sorted(rows, key=lambda r: r[0], reverse=descending)
    acc: dict = {}
    out = {}
    for pos, key, value in ordered:
        k = key if keyed else None
        seen = acc.setdefault(k, [])
        frame = seen + ([value] if inclusive else [])
        vals = [v for v in frame if v is not None]
        if how == "max":
            out[pos] = max(vals) if vals else None
        elif how == "min":
            out[pos] = min(vals) if vals else None
        elif how == "sum":
            out[pos] = sum(vals) if vals else None
        else:
            out[pos] = len(vals)
        seen.append(value)
    return out


@pytest.mark.parametrize("how", ["max", "min", "sum", "count"])
@pytest.mark.parametrize("keyed", [False, True])
@pytest.mark.parametrize("inclusive,descending", [(True, False), (False, False), (True, True)])
@pytest.mark.parametrize("rows_per_bucket", [50, 10_000])
def test_running_matches_scan(spark, how, keyed, inclusive, descending, rows_per_bucket):
    rows = _data(hash((how, keyed, inclusive, descending)) % 1000)
    df = spark.createDataFrame(rows, "pos bigint, k string, v int")
    out = running(df, "pos", [Running("r", how, F.col("v"))],
                  partition_by=["k"] if keyed else [], inclusive=inclusive,
                  descending=descending, rows_per_bucket=rows_per_bucket)
    got = {r.pos: r.r for r in out.collect()}
    assert got == _expected(rows, how, inclusive, descending, keyed)


def test_first_follower_brute_force(spark):
    rnd = random.Random(3)
    events = [(rnd.choice(["k1", "k2", "hot", "hot"]), rnd.choice(["s", "f", "x"]),
               rnd.randint(0, 60)) for _ in range(400)]
    df = spark.createDataFrame(events, "k string, kind string, t bigint")
    for rows_per_bucket in (40, 100_000):
        got = first_follower(df, ["k"], "t", F.col("kind") == "s", F.col("kind") == "f",
                             "ft", rows_per_bucket=rows_per_bucket)
        have = sorted((r.k, r.t, r.ft) for r in got.collect())
        want = sorted((k, t, min((t2 for k2, kind2, t2 in events
                                  if k2 == k and kind2 == "f" and t2 > t), default=None))
                      for k, kind, t in events if kind == "s")
        assert have == want
