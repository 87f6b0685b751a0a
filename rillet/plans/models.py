"""Learned jobs: crawler detection over click behaviour, and a payment
propensity model for newly created orders.

Features are built with Spark aggregations (partial aggregates and the split
running scans, so a hot user never lands in one task) and the models are
Spark ML estimators, trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Running, running
from rillet.plans.orders import PAY_WITHIN_MS, order_matches
from rillet.session import ROWS_PER_TASK, checkpoint_root, materialize, tasks_for
from rillet.sources.tables import read_table

CRAWLER_FEATURES = ["log_clicks", "log_urls", "clicks_per_minute"]


def user_click_features(clicks: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Behaviour features per user from (user_name, url, event_ms) clicks.

    ``log_clicks`` (volume), ``log_urls`` (distinct pages) and
    ``clicks_per_minute`` (clicks per active minute; burstiness).  A user's clicks
    meet in one task, which holds sketches of its own users only.  Users with more
    than ``rows_per_task`` clicks are few, and theirs are partial aggregates
    over user or user x minute, spread however many clicks they have.
    """
    c = clicks.where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())
    n = F.col("n")
    seen = (c.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(n), F.lit(0)).alias("clicks"), F.count(F.lit(1)).alias("users"),
                 F.collect_list(F.when(n > rows_per_task, F.col("user_name"))).alias("busy")).first())
    # A task also holds a sketch of some kB for each user, so a user counts as ten more clicks.
    tasks = tasks_for(seen.clicks + 10 * seen.users, rows_per_task)
    is_busy = F.col("user_name").isin(seen.busy)
    f = _click_totals(c.where(~is_busy), tasks)
    if seen.busy:
        f = f.unionByName(_click_totals(c.where(is_busy)))
    return f.select(
        "user_name", "clicks", "urls",
        F.log1p("clicks").alias("log_clicks"),
        F.log1p("urls").alias("log_urls"),
        (F.col("clicks") / F.col("active_minutes")).alias("clicks_per_minute"))


def _click_totals(clicks: DataFrame, tasks: int | None = None) -> DataFrame:
    """Clicks, distinct urls and active minutes per user, with whole users dealt to ``tasks`` if given."""
    c = clicks.select("user_name", "url", F.floor(F.col("event_ms") / 60_000).alias("minute"))
    if tasks:
        c = c.repartition(tasks, "user_name")
    minutes = (c.groupBy("user_name", "minute").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("user_name").agg(F.count(F.lit(1)).alias("active_minutes"), F.sum("n").alias("clicks")))
    urls = c.groupBy("user_name").agg(F.approx_count_distinct("url", 0.02).alias("urls"))
    return urls.join(minutes, "user_name")


def crawler_traffic_detection(spark: SparkSession, base_dir: str, threshold: float = 4.5,
                              min_clicks: int = 30) -> DataFrame:
    """Score every user's likelihood of being an automated crawler.

    The model learns, from all users, the median and the median absolute
    deviation of each behaviour feature (robust to the crawlers themselves).
    What burstiness is usual is learned from users with ``min_clicks`` or more,
    as fewer clicks rarely share a minute; every user is scored on it.
    Among users that are all alike, a tenth more clicks or pages is still one
    deviation, so small differences flag nobody.
    A user's evidence is its smallest robust z-score across volume, page
    variety and burstiness - a crawler is unusual in all of them at once -
    and ``crawler_score = sigmoid(2 * (evidence - threshold))``.
    Columns: user_name, clicks, urls, the features, evidence, crawler_score,
    is_crawler (score >= 0.5).
    """
    checkpoint_root(spark)
    # Medians, deviations and scores are three passes over the per-user table.
    feats = user_click_features(read_table(spark, base_dir, "click_log")).checkpoint()
    learned = {c: F.when(F.col("clicks") >= min_clicks, F.col(c)) if c == "clicks_per_minute" else F.col(c)
               for c in CRAWLER_FEATURES}
    centers = feats.agg(*[F.coalesce(F.percentile_approx(value, 0.5, 10_000), F.lit(0.0)).alias(c)
                          for c, value in learned.items()]).first()
    spreads = feats.agg(*[F.percentile_approx(F.abs(value - F.lit(centers[c])), 0.5, 10_000).alias(c)
                          for c, value in learned.items()]).first()
    least = {"log_clicks": 0.1, "log_urls": 0.1, "clicks_per_minute": 1e-6}
    zs = [(F.col(c) - F.lit(centers[c])) / F.lit(max(1.4826 * (spreads[c] or 0.0), least[c])) for c in CRAWLER_FEATURES]
    evidence = F.least(*zs)
    score = 1.0 / (1.0 + F.exp(-2.0 * (F.col("evidence") - F.lit(threshold))))
    return (feats.withColumn("evidence", evidence)
            .withColumn("crawler_score", score)
            .withColumn("is_crawler", F.col("crawler_score") >= 0.5))


ORDER_FEATURES = ["hour_of_day", "day_of_week", "log_prior_orders", "prior_paid_share",
                  "log_gap_since_prior", "modifies_before"]
CHECKOUT_NUMBERS = ["log_seconds_open", "log_items", "log_cart_cents", "log_past_orders"]
CHECKOUT_CHOICES = ["channel", "pay_method"]


def order_creation_features(events: DataFrame,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per created order with features known at its creation and its outcome.

    The buyer's history (earlier creates, earlier paid outcomes, time since the
    previous create) comes from running aggregates per user in time order,
    which split a buyer with a large share of the orders into ranges.
    """
    # Written once: the history, the outcomes and the modifications all start from it.
    starts = materialize(order_matches(events, PAY_WITHIN_MS, rows_per_bucket))
    label = (F.col("status") == "paid").cast("double")
    base = starts.select("order_id", "user_id", "create_ms", "pay_ms", label.alias("label"))
    # Outcomes become known to the history at the pay time (or at the timeout).
    known = F.coalesce(F.col("pay_ms"), F.col("create_ms") + F.lit(PAY_WITHIN_MS))
    history = (base.select("user_id", F.col("create_ms").alias("t"), F.lit(1).alias("is_start"),
                           F.lit(0).alias("paid_known"))
               .unionByName(base.select("user_id", known.alias("t"), F.lit(0).alias("is_start"),
                                        F.col("label").cast("int").alias("paid_known"))))
    # Order key: time * 2 + 1 for outcomes, so an outcome at the same instant
    # as a create is not yet visible to it.
    history = history.withColumn("__ord", F.col("t") * 2 + (1 - F.col("is_start")))
    scanned = running(history, "__ord",
                      [Running("prior_orders", "sum", F.col("is_start")),
                       Running("prior_outcomes", "sum", 1 - F.col("is_start")),
                       Running("prior_paid", "sum", F.col("paid_known")),
                       Running("prev_create", "max", F.when(F.col("is_start") == 1,
                                                            F.col("t")))],
                      partition_by=["user_id"], inclusive=False,
                      rows_per_bucket=rows_per_bucket)
    hist = (scanned.where(F.col("is_start") == 1)
            .select("user_id", F.col("t").alias("create_ms"), "prior_orders", "prior_outcomes",
                    "prior_paid", "prev_create")
            # Creates of one buyer at the same instant do not see each other:
            # the shortest history among them is the one before all of them.
            .groupBy("user_id", "create_ms").agg(F.min_by(
                F.struct("prior_orders", "prior_outcomes", "prior_paid", "prev_create"),
                F.coalesce("prior_orders", F.lit(0))).alias("history"))
            .select("user_id", "create_ms", "history.*"))
    modifies = (events.where(F.col("event_type") == "modify").distinct()
                .join(base.select("order_id", "create_ms"), "order_id")
                .where(F.col("event_ms") < F.col("create_ms"))
                .groupBy("order_id", "create_ms").agg(F.count(F.lit(1)).alias("modifies_before")))
    feats = (base.join(hist, ["user_id", "create_ms"], "left")
             .join(modifies, ["order_id", "create_ms"], "left"))
    day_ms = F.pmod(F.col("create_ms"), 86_400_000)
    return feats.select(
        "order_id", "user_id", "create_ms", "label",
        F.floor(day_ms / 3_600_000).cast("double").alias("hour_of_day"),
        F.pmod(F.floor(F.col("create_ms") / 86_400_000) + 4, 7).cast("double")
        .alias("day_of_week"),
        F.log1p(F.coalesce(F.col("prior_orders"), F.lit(0))).alias("log_prior_orders"),
        F.when(F.col("prior_outcomes") > 0, F.col("prior_paid") / F.col("prior_outcomes"))
        .otherwise(F.lit(0.5)).alias("prior_paid_share"),
        F.log1p(F.coalesce((F.col("create_ms") - F.col("prev_create")) / 60_000.0,
                           F.lit(0.0))).alias("log_gap_since_prior"),
        F.coalesce(F.col("modifies_before"), F.lit(0)).cast("double").alias("modifies_before"))


def with_checkout_features(orders: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Add what the shop knew at checkout to orders with ``order_id`` and ``create_ms``.

    An order's last checkout counts.  A missing number becomes 0 with a 1 in
    its ``no_...`` column, a missing choice becomes ``unknown``, so orders
    without a checkout are scored too.
    """
    last = checkouts.groupBy("order_id").agg(F.max_by(
        F.struct("opened_ms", "channel", "pay_method", "items", "cart_cents", "past_orders"),
        "checkout_id").alias("c"))
    numbers = {"log_seconds_open": (F.col("create_ms") - F.col("c.opened_ms")) / 1_000.0,
               "log_items": F.col("c.items"), "log_cart_cents": F.col("c.cart_cents"),
               "log_past_orders": F.col("c.past_orders")}
    return (orders.join(last, "order_id", "left")
            .withColumns({name: F.when(value.isNull(), 0.0).otherwise(F.log1p(F.greatest(value, F.lit(0))))
                          for name, value in numbers.items()})
            .withColumns({f"no_{name}": value.isNull().cast("double") for name, value in numbers.items()})
            .withColumns({name: F.coalesce(f"c.{name}", F.lit("unknown")) for name in CHECKOUT_CHOICES})
            .drop("c"))


def payment_propensity_model(spark: SparkSession, base_dir: str, train_share: float = 0.8,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Probability that a newly created order is paid within 15 minutes.

    Trains a logistic regression over the buyer's history and the order's
    checkout on the earliest ``train_share`` of creation time, measures AUC on
    the later, held-out orders, and scores every order - including the open
    ones whose 15 minutes had not passed when the log ends.
    Columns: order_id, user_id, create_ms, split (train / test / open),
    label (null when open), score, test_auc.
    """
    events = read_table(spark, base_dir, "order_events")
    # The estimator makes many passes over its input: write the features once
    # to the shared checkpoint folder and read them from there.
    checkpoint_root(spark)
    feats = with_checkout_features(order_creation_features(events, rows_per_bucket),
                                   read_table(spark, base_dir, "order_checkouts")).checkpoint()
    bounds = events.agg(F.min("event_ms").alias("lo"), F.max("event_ms").alias("hi")).first()
    if bounds["lo"] is None:
        return feats.select("order_id", "user_id", "create_ms", F.lit("open").alias("split"), "label",
                            *[F.lit(None).cast("double").alias(name) for name in ("score", "test_auc")])
    cut = bounds["lo"] + int((bounds["hi"] - bounds["lo"]) * train_share)
    open_from = bounds["hi"] - PAY_WITHIN_MS
    split = (F.when(F.col("create_ms") > F.lit(open_from), "open")
             .when(F.col("create_ms") < F.lit(cut), "train").otherwise("test"))
    data = feats.withColumn("split", split)
    chosen = [f"{name}_is" for name in CHECKOUT_CHOICES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=CHECKOUT_CHOICES, outputCols=[f"{name}_id" for name in CHECKOUT_CHOICES],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{name}_id" for name in CHECKOUT_CHOICES], outputCols=chosen, dropLast=False),
        VectorAssembler(inputCols=[*ORDER_FEATURES, *CHECKOUT_NUMBERS, *[f"no_{name}" for name in CHECKOUT_NUMBERS],
                                   *chosen], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20,
                           regParam=0.01, probabilityCol="prob")])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("score", vector_to_array("prob")[1])
    test = scored.where(F.col("split") == "test")
    auc = (BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                         metricName="areaUnderROC").evaluate(test)
           if not test.isEmpty() else None)
    return scored.select("order_id", "user_id", "create_ms", "split",
                         F.when(F.col("split") != "open", F.col("label")).alias("label"),
                         "score", F.lit(auc).cast("double").alias("test_auc"))
