"""Streaming detection of paid and timed-out orders.

Per order the state holds its creates and payments until the watermark has passed
the time to pay; then each start is written once, as paid or timed out, and leaves
the state.  Starts still open when the available input ends are decided by what
has arrived, and a payment that lands later still revises them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.plans.orders import PAY_WITHIN_MS, order_matches
from rillet.session import job_dir, stable_key
from rillet.sources.tables import stream_table
from rillet.streaming.runner import run_available, stateful_session, stored_state

STARTS = "order_id string, user_id string, create_ms bigint, status string, pay_ms bigint, timeout_ms bigint"
KEPT = "users array<string>, created array<bigint>, paid array<bigint>"


def decide_orders(within_ms: int):
    """The function that Spark calls with an order's new events, and when the watermark reaches its timeout."""

    def decide(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        users, created, paid = state.get if state.exists else ([], [], [])
        starts, pays = set(zip(created, users)), set(paid)
        for frame in frames:
            for user, kind, at in zip(frame["user_id"], frame["event_type"], frame["event_ms"]):
                starts.add((int(at), user)) if kind == "create" else pays.add(int(at))
        passed = state.getCurrentWatermarkMs()
        rows = []
        for at, user in sorted(starts) if state.hasTimedOut else []:
            if at + within_ms <= passed:
                pay = min((p for p in pays if at < p < at + within_ms), default=None)
                rows.append((key[0], user, at, "timeout" if pay is None else "paid", pay,
                             at + within_ms if pay is None else None))
                starts.remove((at, user))
        # No create that is yet to come can be older than the watermark.
        pays = {p for p in pays if p > min([passed, *(at for at, _ in starts)])}
        if starts or pays:
            state.update(([user for _, user in sorted(starts)], [at for at, _ in sorted(starts)], sorted(pays)))
            due = min([at + within_ms for at, _ in starts] or [max(pays)])
            state.setTimeoutTimestamp(max(due, passed + 1))
        elif state.exists:
            state.remove()
        if rows:  # most calls decide nothing, and an empty frame takes longer to make than all the rest
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in STARTS.split(", ")]).astype(
                {"pay_ms": "Int64", "timeout_ms": "Int64"})

    return decide


def order_payment_timeouts_stream(spark: SparkSession, base_dir: str, within_ms: int = PAY_WITHIN_MS,
                                  lateness_ms: int = 60 * 86_400_000, folder: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every start of the streamed order events, paid or timed out.

    Events may land in any order, each up to ``lateness_ms`` after younger ones.  Starts
    that nothing can change any more are appended to ``starts`` in the job's folder,
    with paid ones and those that timed out in a folder each.
    """
    folder = folder or job_dir(spark, "order_payment_timeouts", stable_key(base_dir, str(within_ms), str(lateness_ms)))
    events = (stream_table(stateful_session(spark), base_dir, "order_events", max_files_per_trigger)
              .where(F.col("event_type").isin("create", "pay"))
              .withColumn("event_time", F.timestamp_millis("event_ms"))
              .withWatermark("event_time", f"{lateness_ms} milliseconds"))
    decided = events.groupBy("order_id").applyInPandasWithState(
        decide_orders(within_ms), STARTS, KEPT, "append", GroupStateTimeout.EventTimeTimeout)
    path = os.path.join(folder, "starts")
    run_available(decided.writeStream.format("parquet").partitionBy("status").option("path", path),
                  os.path.join(folder, "checkpoint"))
    state = F.col("value.groupState")
    event = lambda user, kind, at: F.struct(user.alias("user_id"), F.lit(kind).alias("event_type"), at.alias("event_ms"))
    still_open = stored_state(spark, folder).select(F.col("key.order_id").alias("order_id"), F.inline(F.concat(
        F.transform(F.arrays_zip(state["users"].alias("user"), state["created"].alias("at")),
                    lambda start: event(start["user"], "create", start["at"])),
        F.transform(state["paid"], lambda at: event(F.lit(None).cast("string"), "pay", at)))))
    columns = [field.split()[0] for field in STARTS.split(", ")]
    return (spark.read.schema(STARTS).parquet(path).select(columns)
            .unionByName(order_matches(still_open, within_ms).select(columns)))


def order_facts_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One wide, current row per order from the streams of its events and of its checkouts.

    Either may land first, alone or twice.  State stores keep each order's earliest
    event, create and payment, its distinct modify events and its latest checkout;
    the row is put together from them.
    """
    folder = folder or job_dir(spark, "order_facts", stable_key(base_dir))
    session = stateful_session(spark)
    events = stream_table(session, base_dir, "order_events", max_files_per_trigger)
    kind = F.explode(F.array_distinct(F.array(F.lit("any"), F.when(F.col("event_type").isin("create", "pay"), F.col("event_type"))
                                              .otherwise("any")))).alias("kind")
    latest = F.struct("opened_ms", "checkout_id", "channel", "pay_method", "items", "cart_cents", "past_orders")
    kept = {
        "first": events.select("order_id", kind, F.struct("event_ms", "user_id").alias("first"))
                       .groupBy("order_id", "kind").agg(F.min("first")),
        "modifies": events.where("event_type = 'modify'").groupBy("order_id", "user_id", "event_ms").count(),
        "checkout": stream_table(session, base_dir, "order_checkouts", max_files_per_trigger)
                    .select("order_id", latest.alias("checkout")).groupBy("order_id").agg(F.max("checkout"))}
    for name, state in kept.items():
        run_available(state.writeStream.format("noop").outputMode("update"), os.path.join(folder, name, "checkpoint"))
    state = {name: stored_state(spark, os.path.join(folder, name)) for name in kept}
    first = state["first"].select("key.*", "value.*").toDF("order_id", "kind", "first")
    at = lambda name: F.min(F.when(F.col("kind") == name, F.col("first")))
    orders = first.groupBy("order_id").agg(at("any")["user_id"].alias("user_id"), at("create")["event_ms"].alias("created_ms"),
                                           at("pay")["event_ms"].alias("paid_ms"))
    modifies = state["modifies"].groupBy("key.order_id").agg(F.count("*").alias("modifies"))
    checkouts = state["checkout"].select("key.order_id", "value.*").toDF("order_id", "checkout")
    return (orders.join(modifies, "order_id", "left").join(checkouts, "order_id", "full")
            .select("order_id", "user_id", "created_ms", "paid_ms", F.coalesce("modifies", F.lit(0)).alias("modifies"),
                    *[F.col("checkout")[name].alias(name) for name in
                      ("checkout_id", "opened_ms", "channel", "pay_method", "items", "cart_cents", "past_orders")]))


ORDER_FACTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events),
f AS (SELECT order_id, arg_min(user_id, (event_ms, user_id)) AS user_id, min(event_ms) FILTER (WHERE event_type = 'create') AS created_ms,
             min(event_ms) FILTER (WHERE event_type = 'pay') AS paid_ms, count(*) FILTER (WHERE event_type = 'modify') AS modifies
      FROM e GROUP BY order_id),
c AS (SELECT * FROM order_checkouts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY opened_ms DESC, checkout_id DESC) = 1)
SELECT coalesce(f.order_id, c.order_id) AS order_id, user_id, created_ms, paid_ms, coalesce(modifies, 0) AS modifies, checkout_id,
       opened_ms, channel, pay_method, items, cart_cents, past_orders
FROM f FULL JOIN c ON f.order_id = c.order_id
"""
