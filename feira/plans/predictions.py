"""Predictions learnt from the past: unhappy customers and the sales of the coming weeks.

Both learn by sums over distributed rows, so the history may grow without bound,
and neither looks at anything that lies after its cut-off date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import dates
from feira.session import materialize_once

LEARN_UNTIL = "2018-05-01"
LAST_WEEK = "2018-08-31"
SMOOTHING = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6)
BACKTESTS = 8  # earlier cut-off weeks on which the smoothing is chosen


def delivery_features(fact: DataFrame, items: DataFrame) -> DataFrame:
    """What is known of each order of the review fact when it arrives; nothing comes from its reviews."""
    lines = items.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("_lines"), F.count_distinct("seller_id").alias("_sellers"),
        F.avg("price").alias("_price"), F.avg("freight_value").alias("_freight"))
    orders = fact.groupBy("order_id").agg(
        F.max("order_purchase_date").alias("purchased"),
        F.max(dates.delay_days("order_estimated_delivery_date", "order_delivered_customer_date")).alias("_delay"),
        F.max(dates.delivery_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("_days"))
    delay, days = F.col("_delay"), F.col("_days")

    def within(value, low: int, high: int):
        return F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), value)) / 10, F.lit(0.0))

    return orders.join(lines, "order_id", "left").select(
        "order_id", "purchased", within(delay, -30, 0).alias("early"), within(delay, 0, 5).alias("late"),
        within(delay - 5, 0, 20).alias("very_late"), F.coalesce((delay >= 1).cast("double"), F.lit(0.0)).alias("missed"),
        within(days, 0, 60).alias("days"), delay.isNull().cast("double").alias("undated"),
        within(F.col("_lines"), 0, 10).alias("lines"), within(F.col("_sellers"), 0, 5).alias("sellers"),
        F.coalesce(F.log1p("_price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.log1p("_freight"), F.lit(0.0)).alias("freight"))


def dissatisfied_order_risk(fact: DataFrame, items: DataFrame, until: str = LEARN_UNTIL) -> DataFrame:
    """Probability that a review of an order bought from ``until`` on gives one or two stars.

    A logistic regression learns from the reviews of orders bought before that
    day.  Where these are all good or all bad, every order gets their share,
    counted with one more of each kind.
    """
    features = materialize_once(delivery_features(fact, items))
    scored = features.where(F.col("purchased") >= F.lit(until).cast("date"))
    reviews = fact.where(F.col("review_score").between(1, 5)).select(
        "order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    past = features.where(F.col("purchased") < F.lit(until).cast("date")).join(reviews, "order_id")
    seen = past.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("bad")).first()
    if seen.bad in (0, seen.n):
        return scored.select("order_id", F.lit((seen.bad + 1) / (seen.n + 2)).alias("probability"))
    assembler = VectorAssembler(outputCol="features", inputCols=[
        c for c in features.columns if c not in ("order_id", "purchased")])
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(assembler.transform(past))
    chance = vector_to_array("probability")[1]
    return model.transform(assembler.transform(scored)).select(
        "order_id", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance)).alias("probability"))


def category_sales_forecast(weekly: DataFrame, last_week: str = LAST_WEEK, weeks: int = 4,
                            smoothing: Sequence[float] = SMOOTHING) -> DataFrame:
    """Each category's expected sales value in the weeks after ``last_week``.

    The forecast is a mean of the category's past weeks in which each week
    counts less than the one after it (exponential smoothing); weeks without
    sales count as 0.  How fast weeks lose weight is chosen once for all
    categories: the way that would have forecast the weeks after earlier
    cut-off weeks best.
    """
    cut = F.lit(last_week).cast("date")
    history = weekly.where(F.col("week_end_date") <= cut).select(
        "category", (F.datediff(cut, "week_end_date") / 7).cast("int").alias("age"),
        F.coalesce(F.col("total_value"), F.lit(0.0)).cast("double").alias("value"))
    origins = F.array(F.lit(0), *(F.lit(weeks + k) for k in range(BACKTESTS)))
    tried = history.select("*", F.explode(origins).alias("origin")).select(
        "*", F.explode(F.array(*map(F.lit, smoothing))).alias("speed"))
    since = F.col("age") - F.col("origin")  # weeks before the cut-off; negative ones come after it
    after = F.when((since < 0) & (since >= -weeks), F.col("value"))
    kept = 1 - F.col("speed")
    levels = tried.groupBy("category", "origin", "speed").agg(
        F.sum(F.when(since >= 0, F.col("value") * F.pow(kept, since))).alias("weighted"),
        F.max(since).alias("first"), F.coalesce(F.sum(after), F.lit(0.0)).alias("came"),
        F.coalesce(F.sum(after * after), F.lit(0.0)).alias("squares")).select(
        "category", "origin", "speed", "came", "squares",
        (F.col("weighted") * F.col("speed") / (1 - F.pow(kept, F.col("first") + 1))).alias("level"))
    level = F.col("level")
    error = F.when(F.col("origin") > 0, weeks * level * level - 2 * level * F.col("came") + F.col("squares"))
    levels = materialize_once(levels.withColumn("error", error))
    best = levels.groupBy("speed").agg(F.coalesce(F.sum("error"), F.lit(0.0)).alias("error")).orderBy(
        "error", "speed").limit(1).select("speed")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("ahead")
    return levels.where("origin = 0").join(F.broadcast(best), "speed").select("category", "level", ahead).select(
        "category", F.date_add(cut, 7 * F.col("ahead")).alias("week_end_date"), level.alias("forecast_value"))
