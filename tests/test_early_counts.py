"""Counts at every tick of a window: totals are final before they are written out tick by tick."""

from rillet.operators.windows import cumulative_ticks
from rillet.sources.tables import SCHEMAS
from rillet.streaming.clicks import stream_url_early_counts
from rillet.streaming.state import VersionedTable


def test_ticks_are_not_shuffled(spark, capsys):
    clicks = spark.createDataFrame([("a", 10_500), ("a", 10_999), ("a", 17_000), ("b", 19_999)], "url string, event_ms bigint")
    found = cumulative_ticks(clicks, "event_ms", ["url"], 10_000, 1_000)
    assert {(r.url, r.tick_ms, r.clicks) for r in found.collect()} == {
        *(("a", tick, 2 if tick < 18_000 else 3) for tick in range(11_000, 20_001, 1_000)), ("b", 20_000, 1)}
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")


def test_ticks_of_a_stream_are_not_shuffled(spark, tmp_path, monkeypatch, capsys):
    plans, write = [], VersionedTable.write

    def explained(table, df, *rest, **named):
        if "tick_ms" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        write(table, df, *rest, **named)

    monkeypatch.setattr(VersionedTable, "write", explained)
    clicks = [(i, "u", "a", at, at, at) for i, at in enumerate((10_500, 17_000, 31_000))]
    spark.createDataFrame(clicks, SCHEMAS["click_log"]).write.parquet(f"{tmp_path}/click_log.parquet")
    found = stream_url_early_counts(spark, str(tmp_path), folder=f"{tmp_path}/job")
    assert found.where("window_start = 10000").count() == 10
    assert plans and all(plan.index("Generate") < plan.index("Exchange") for plan in plans)
