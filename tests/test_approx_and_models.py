"""Approximate queries stay within their stated error; learned jobs behave."""

import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from rillet.plans import clicks, hub, models, orders
from rillet.sources.changes import HUB_COLUMNS
from rillet.sources.tables import SCHEMAS
from tests.frames import data_dir
from tests.tables import write_tables


def _con(base):
    con = duckdb.connect()
    for t in ("click_log", "order_events", "hub_snapshot", "change_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_unique_users_within_bound(spark, scale):
    base = data_dir(scale)
    exact = dict(_con(base).execute("""
        SELECT (floor(event_ms / 3600000) * 3600000)::BIGINT, count(DISTINCT user_name)
        FROM click_log WHERE user_name IS NOT NULL AND event_ms IS NOT NULL GROUP BY 1""")
                 .fetchall())
    got = {r.hour_start: r.users_estimate
           for r in clicks.hourly_unique_users_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for hour, true in exact.items():
        assert abs(got[hour] - true) <= (5 if true < 100 else 0.05 * true)


def _rank_ok(values, q, reported, slack):
    values = sorted(values)
    n = len(values)
    lo = sum(v < reported for v in values)
    hi = sum(v <= reported for v in values)
    return reported in values and lo - slack * n <= q * n <= hi + slack * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_quantiles_rank_error(spark, scale):
    base = data_dir(scale)
    rows = _con(base).execute("""
        SELECT strftime(make_timestamp(arrival_ms * 1000), '%Y-%m-%d'), arrival_ms - event_ms
        FROM click_log WHERE event_ms IS NOT NULL""").fetchall()
    by_day: dict = {}
    for day, d in rows:
        by_day.setdefault(day, []).append(d)
    for r in clicks.arrival_delay_quantiles(spark, base).collect():
        vals = by_day[r.day]
        assert r.rows == len(vals) and r.max_delay == max(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, 0.01)


def test_pay_latency_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    paid = orders.order_payment_timeouts(spark, base).where(F.col("status") == "paid")
    gaps: dict = {}
    for r in paid.collect():
        day = spark.sql(f"SELECT date_from_unix_date({r.create_ms // 86_400_000})").first()[0]
        gaps.setdefault(str(day), []).append(r.pay_ms - r.create_ms)
    for r in orders.order_pay_latency_quantiles(spark, base).collect():
        assert r.paid == len(gaps[r.day])
        assert _rank_ok(gaps[r.day], 0.5, r.p50, 0.01) and _rank_ok(gaps[r.day], 0.9, r.p90, 0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_guarantees(spark, scale):
    base = data_dir(scale)
    con = _con(base)
    n = con.execute("SELECT count(url) FROM click_log").fetchone()[0]
    true = dict(con.execute("SELECT url, count(*) FROM click_log WHERE url IS NOT NULL "
                            "GROUP BY 1").fetchall())
    got = {r.url: r.est_views for r in clicks.url_heavy_hitters_approx(spark, base).collect()}
    assert {u for u, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[u] >= 0.009 * n and abs(got[u] - true[u]) <= 0.001 * n for u in got)


def test_crawler_is_found(spark):
    scored = models.crawler_traffic_detection(spark, data_dir("sf0.01"))
    flagged = [r.user_name for r in scored.where("is_crawler").collect()]
    assert flagged == ["crawler_0"]
    assert scored.count() == scored.select("user_name").distinct().count()


def _clicks(spark, users):
    """A click log of ``user -> (clicks, milliseconds between them)``, each click on its own page."""
    rows = [(user, i, i * step) for user, (n, step) in users.items() for i in range(n)]
    return write_tables(spark, {"click_log": [(k, user, f"/p{i}", ms, k, None) for k, (user, i, ms) in enumerate(rows)]})


def test_crawler_with_few_clicks_is_found(spark):
    base = _clicks(spark, {f"u{i}": (3 + i % 2, 60_000) for i in range(200)} | {"fast": (29, 1_000)})
    assert [r.user_name for r in models.crawler_traffic_detection(spark, base).where("is_crawler").collect()] == ["fast"]


def test_small_differences_between_like_users_flag_nobody(spark):
    base = _clicks(spark, {f"u{i}": (40, 60_000) for i in range(50)} | {"quick": (42, 50_000)})
    assert models.crawler_traffic_detection(spark, base).where("is_crawler").isEmpty()


def test_missing_checkouts_are_features_too(spark):
    created = spark.createDataFrame([("a", 61_000), ("b", 61_000), ("c", 61_000)], "order_id string, create_ms bigint")
    checkouts = spark.createDataFrame([(1, "a", 0, "web", "card", 1, 100, 0), (2, "a", 1_000, None, "wallet", 2, None, 3),
                                       (3, "b", 90_000, "app", None, 0, 0, None)], SCHEMAS["order_checkouts"])
    got = {r.order_id: r for r in models.with_checkout_features(created, checkouts).collect()}
    assert (got["a"].channel, got["a"].pay_method, got["a"].no_log_cart_cents) == ("unknown", "wallet", 1)
    assert abs(got["a"].log_seconds_open - math.log1p(60)) < 1e-9
    assert (got["b"].log_seconds_open, got["b"].no_log_seconds_open, got["b"].no_log_past_orders) == (0, 0, 1)
    assert all(got["c"][f"no_{name}"] == 1 and got["c"][name] == 0 for name in models.CHECKOUT_NUMBERS)


def test_propensity_scores_every_start(spark):
    base = data_dir("sf0.01")
    scored = models.payment_propensity_model(spark, base)
    assert scored.first().test_auc > 0.75
    starts = orders.order_payment_timeouts(spark, base).count()
    assert scored.count() == starts
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    splits = {r.split for r in scored.select("split").distinct().collect()}
    assert {"train", "test"} <= splits
    assert scored.where((F.col("split") == "open") & F.col("label").isNotNull()).count() == 0


def test_snapshot_documents_round_trip(spark):
    base = data_dir("odd")
    docs = {r.hub_id: json.loads(r.record) for r in hub.cdc_json_encode(spark, base).collect()}
    snap = {r.hub_id: r for r in spark.read.parquet(f"{base}/hub_snapshot.parquet").collect()}
    assert set(docs) == set(snap)
    for hub_id, doc in docs.items():
        assert set(doc) == {"before", "after", "source", "op", "ts_ms"}
        assert doc["op"] == "r" and doc["before"] is None and doc["ts_ms"] is None
        assert doc["source"] == {"db": "fleet", "table": "hub", "pos": snap[hub_id].snap_pos,
                                 "ts_ms": None}
        assert doc["after"] == {c: snap[hub_id][c] for c in HUB_COLUMNS}


def test_capture_json_matches_capture(spark, tmp_path):
    base = data_dir("sf0.01")
    quarantine_path = str(tmp_path / "bad")
    as_json = hub.hub_capture_json(spark, base, sink=str(tmp_path / "docs"),
                                   quarantine_path=quarantine_path)
    decoded = hub.hub_change_capture(spark, base)
    assert sorted((r.pos, r.hub_id, r.op) for r in as_json.collect()) == \
        sorted((r.pos, r.hub_id, r.op) for r in decoded.collect())
    texts = spark.read.text(str(tmp_path / "docs")).collect()
    assert len(texts) == as_json.count()
    assert all(json.loads(t.value)["op"] in ("r", "c", "u", "d") for t in texts)
    bad = spark.read.parquet(quarantine_path).collect()
    assert all(_unparseable(r.record) for r in bad)


def test_quarantine_holds_every_unparseable_record(spark, tmp_path):
    base = data_dir("sf0.1")
    hub.hub_change_capture(spark, base, quarantine_path=str(tmp_path / "bad"))
    bad = sorted(r.log_pos for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    records = spark.read.parquet(f"{base}/change_log.parquet").collect()
    assert bad == sorted(r.log_pos for r in records if _unparseable(r.record))
    assert bad


def _unparseable(text):
    try:
        json.loads(text)
        return False
    except ValueError:
        return True


def test_first_simultaneous_orders_have_no_history(spark):
    from rillet.plans.models import order_creation_features

    events = spark.createDataFrame([("u", "a", "create", 1_000), ("u", "b", "create", 1_000), ("u", "c", "create", 5_000)],
                                   "user_id string, order_id string, event_type string, event_ms long")
    prior = {r.order_id: r.log_prior_orders for r in order_creation_features(events).collect()}
    assert prior["a"] == prior["b"] == 0 < prior["c"]
