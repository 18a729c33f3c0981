"""Operational analyses of orders, deliveries, payments, reviews and customers.

These answer the questions the sales and review models raise: which
delivered orders the sales fact loses and why, which categories and state
codes fall out of lookups, how late deliveries are by seller and state, how
payments reconcile with order lines, and how buyers and reviews behave over
time.  All of them are joins and aggregations with partial aggregation
before each shuffle; distinct counts over people are approximate (HLL++)
where the report allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.labels import delay_bucket
from feira.functions.numbers import int_mean, money, money_sum, ratio, round_money
from feira.operators.joins import lookup_join, semi_join
from feira.session import materialize_once

DELIVERED = "delivered"


def _delivered(staged_orders: DataFrame) -> DataFrame:
    return staged_orders.where(F.col("order_status") == DELIVERED)


def seller_delivery_performance(items: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders and the share that arrived after the estimate."""
    pairs = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    late = (dates.day_diff("order_delivered_customer_date", "order_estimated_delivery_date") >= 1)
    per_order = (_delivered(staged_orders)
                 .where(F.col("order_delivered_customer_date").isNotNull())
                 .groupBy("order_id").agg(F.max(late.cast("int")).alias("_late")))
    joined = pairs.join(per_order, "order_id")
    return (joined.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_orders"))
            .withColumn("late_share", ratio("late_orders", "delivered_orders")))


def order_status_by_month(staged_orders: DataFrame) -> DataFrame:
    """Orders per purchase month and raw status (exact text; NULL its own group)."""
    return (staged_orders.groupBy(dates.month_end("order_purchase_timestamp")
                                  .alias("month_end_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def geolocation_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: rows, distinct coordinate pairs and mean coordinates.

    Distinct points are counted exactly in two aggregation steps (prefix and
    point first, then prefix), so no group's points are gathered in one set.
    """
    zip_col = F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    per_point = (geolocation.groupBy(zip_col, "geolocation_lat", "geolocation_lng")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.sum("geolocation_lat").alias("_lat_sum"),
                      F.count("geolocation_lat").alias("_lat_n"),
                      F.sum("geolocation_lng").alias("_lng_sum"),
                      F.count("geolocation_lng").alias("_lng_n")))
    is_point = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    return (per_point.groupBy("zip_code_prefix")
            .agg(F.sum("_rows").cast("long").alias("rows"),
                 F.count_if(is_point).alias("points"),
                 (F.sum("_lat_sum") / F.sum("_lat_n")).alias("mean_lat"),
                 (F.sum("_lng_sum") / F.sum("_lng_n")).alias("mean_lng")))


def monthly_buyers_approx(staged_orders: DataFrame, staged_customers: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people buying delivered orders, per purchase month."""
    rows = (_delivered(staged_orders)
            .where(F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", dates.month_end("order_purchase_timestamp")
                    .alias("month_end_date"))
            .join(staged_customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return rows.groupBy("month_end_date").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def review_coverage_by_month(staged_orders: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Share of delivered orders with at least one review, per purchase month."""
    orders = (_delivered(staged_orders).where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", dates.month_end("order_purchase_timestamp")
                      .alias("month_end_date")).distinct())
    reviewed = (staged_reviews.where(F.col("order_id").isNotNull()).select("order_id")
                .distinct().withColumn("_reviewed", F.lit(1)))
    joined = orders.join(reviewed, "order_id", "left")
    return (joined.groupBy("month_end_date")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count("_reviewed").alias("reviewed_orders"))
            .withColumn("coverage", ratio("reviewed_orders", "delivered_orders")))


def _customer_states(staged_customers: DataFrame, states: DataFrame) -> DataFrame:
    """(customer_id, iso_code, copies): staged customers whose code is a known state."""
    per_state = (staged_customers
                 .groupBy("customer_id", F.col("customer_state").alias("iso_code"))
                 .agg(F.count(F.lit(1)).alias("_copies")))
    return lookup_join(per_state, states.select("iso_code"), "iso_code", "left_semi")


def freight_share_by_state(items: DataFrame, orders: DataFrame, staged_customers: DataFrame,
                           states: DataFrame) -> DataFrame:
    """Freight as a share of item price for delivered lines, per customer state.

    Lines are summed per order first, so the state join sees one row per
    order instead of one per line.
    """
    lines = (items.distinct()
             .where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("_lines"), money_sum("price").alias("_price"),
                  money_sum("freight_value").alias("_freight")))
    owners = (orders.where(F.col("order_status") == DELIVERED)
              .select("order_id", "customer_id").distinct())
    located = (lines.join(owners, "order_id")
               .join(_customer_states(staged_customers, states), "customer_id"))
    agg = located.groupBy("iso_code").agg(
        F.sum(F.col("_lines") * F.col("_copies")).cast("long").alias("lines"),
        F.sum(F.col("_price") * F.col("_copies")).alias("_p"),
        F.sum(F.col("_freight") * F.col("_copies")).alias("_f"))
    return agg.select("iso_code", "lines", round_money("_p").alias("price_total"),
                      round_money("_f").alias("freight_total"),
                      ratio("_f", "_p").alias("freight_share"))


def order_delivery_timeline(staged_orders: DataFrame) -> DataFrame:
    """Per delivered order row: purchase day, sales week, month, delivery and delay days."""
    day = dates.to_day("order_purchase_timestamp")
    delay = dates.delay_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return _delivered(staged_orders).select(
        "order_id", "customer_id", day.alias("order_purchase_date"),
        dates.sales_week_end(day).alias("sales_week_end"),
        dates.month_end(day).alias("month_end_date"),
        dates.delivery_days("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_days"),
        delay.alias("delay_days"),
        delay_bucket(delay).alias("delivery_status"))


def order_payment_reconciliation(items: DataFrame, payments: DataFrame,
                                 tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments do not add up to the value of their lines.

    Both sides are reduced to one row per order before the full outer join.
    """
    lines = (items.distinct().where(F.col("order_id").isNotNull())
             .groupBy("order_id")
             .agg(F.sum(money("price") + money("freight_value")).alias("_items")))
    paid = (payments.distinct().where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(money_sum("payment_value").alias("_paid")))
    both = lines.join(paid, "order_id", "full_outer").select(
        "order_id", F.round("_items", 2).alias("_i"), F.round("_paid", 2).alias("_p"))
    diff = F.col("_p") - F.col("_i")
    return (both.where(F.col("_i").isNull() | F.col("_p").isNull() |
                       (F.abs(diff) > F.lit(str(tolerance)).cast("decimal(18,2)")))
            .select("order_id", F.col("_i").cast("double").alias("items_total"),
                    F.col("_p").cast("double").alias("payments_total"),
                    diff.cast("double").alias("difference")))


def delivered_orders_dropped(orders: DataFrame, items: DataFrame, payments: DataFrame,
                             products: DataFrame, categories: DataFrame) -> DataFrame:
    """Delivered orders missing from the sales fact, with the reason.

    Lines are scanned once: each line is flagged by whether its product has
    an English category, then reduced to one row per order.  Payments are
    reduced to their distinct order ids.  No line or payment is multiplied.
    """
    candidates = (orders.where(F.col("order_status") == DELIVERED)
                  .select("order_id").where(F.col("order_id").isNotNull()).distinct())
    translated = (lookup_join(products.select("product_id", "product_category_name"),
                              categories.select("product_category_name"),
                              "product_category_name", "left_semi")
                  .select("product_id", F.lit(True).alias("_translated")))
    per_order = (items.select("order_id", "product_id")
                 .join(translated, "product_id", "left")
                 .groupBy("order_id")
                 .agg(F.lit(True).alias("has_lines"),
                      F.max(F.coalesce("_translated", F.lit(False))).alias("has_translated_line")))
    with_payments = (payments.select("order_id").distinct()
                     .withColumn("has_payments", F.lit(True)))
    flagged = (candidates.join(per_order, "order_id", "left")
               .join(with_payments, "order_id", "left")
               .select("order_id",
                       *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                         for c in ("has_lines", "has_payments", "has_translated_line")]))
    return flagged.where(~(F.col("has_lines") & F.col("has_payments") &
                           F.col("has_translated_line")))


def untranslated_categories(products: DataFrame, categories: DataFrame,
                            items: DataFrame) -> DataFrame:
    """Product categories without an English name, with their products and order lines."""
    missing = lookup_join(products.select("product_id", "product_category_name"),
                          categories.select("product_category_name"),
                          "product_category_name", "left_anti")
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    joined = missing.join(per_product, "product_id", "left")
    return joined.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"))


def customers_unknown_state(staged_customers: DataFrame, states: DataFrame) -> DataFrame:
    """Staged state codes that match no state, with the customer rows holding each."""
    per_code = staged_customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"))
    return lookup_join(per_code, states.select(F.col("iso_code").alias("customer_state")),
                       "customer_state", "left_anti")


def late_delivery_by_state(staged_orders: DataFrame, staged_customers: DataFrame,
                           states: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived late, per purchase month and state."""
    late = dates.day_diff("order_delivered_customer_date", "order_estimated_delivery_date") >= 1
    rows = (_delivered(staged_orders)
            .where(F.col("order_delivered_customer_date").isNotNull())
            .select("customer_id",
                    dates.month_end("order_purchase_timestamp").alias("month_end_date"),
                    late.cast("int").alias("_late"))
            .join(_customer_states(staged_customers, states), "customer_id"))
    return (rows.groupBy("month_end_date", "iso_code")
            .agg(F.sum("_copies").cast("long").alias("orders"),
                 F.sum(F.col("_late") * F.col("_copies")).cast("long").alias("late_orders"))
            .withColumn("late_share", ratio("late_orders", "orders")))


def review_score_by_category(staged_reviews: DataFrame, items: DataFrame,
                             products: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean review score per English category; a review counts once per category of its order."""
    english = lookup_join(products.select("product_id", "product_category_name"),
                          categories, "product_category_name").select(
        "product_id", F.col("product_category_name_english").alias("category"))
    order_categories = (items.select("order_id", "product_id").join(english, "product_id")
                        .select("order_id", "category").distinct())
    scored = staged_reviews.where(F.col("review_score").between(1, 5)).select(
        "order_id", "review_score")
    joined = scored.join(order_categories, "order_id")
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum("review_score").alias("_s"))
            .select("category", "reviews", int_mean("_s", "reviews").alias("avg_score")))


def review_response_time(staged_reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, answered reviews, mean and max days to answer."""
    days = dates.day_diff("review_answer_timestamp", "review_creation_date")
    rows = staged_reviews.select(
        dates.month_end("review_creation_date").alias("month_end_date"),
        F.col("review_answer_timestamp").isNotNull().alias("_answered"),
        F.when(F.col("review_answer_timestamp").isNotNull(), days).alias("_days"))
    return (rows.groupBy("month_end_date")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if("_answered").alias("answered"),
                 F.sum("_days").alias("_s"), F.count("_days").alias("_n"),
                 F.max("_days").cast("int").alias("max_answer_days"))
            .select("month_end_date", "reviews", "answered",
                    int_mean("_s", "_n").alias("avg_answer_days"), "max_answer_days"))


def payment_mix_by_month(payments: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Payments, paid value and mean installments per purchase month and payment type."""
    months = staged_orders.select(
        "order_id", dates.month_end("order_purchase_timestamp").alias("month_end_date")
    ).distinct()
    joined = payments.distinct().join(months, "order_id")
    return (joined.groupBy("month_end_date", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"),
                 money_sum("payment_value").alias("_v"),
                 F.sum("payment_installments").alias("_s"),
                 F.count("payment_installments").alias("_n"))
            .select("month_end_date", "payment_type", "payments",
                    round_money("_v").alias("total_value"),
                    int_mean("_s", "_n").alias("avg_installments")))


def repeat_buyers(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """People with two or more delivered orders, with first and last purchase.

    Orders are reduced to one row per person and order before counting.
    """
    rows = (_delivered(staged_orders)
            .select("customer_id", "order_id", "order_purchase_timestamp")
            .join(staged_customers.select("customer_id", "customer_unique_id"), "customer_id")
            .where(F.col("customer_unique_id").isNotNull()))
    per_order = rows.groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"))
    return (per_order.groupBy("customer_unique_id")
            .agg(F.count("order_id").alias("orders"),
                 F.min("_first").alias("first_purchase"),
                 F.max("_last").alias("last_purchase"))
            .where(F.col("orders") >= 2))


def delivery_stage_days_by_month(staged_orders: DataFrame) -> DataFrame:
    """Mean calendar days per delivery stage for delivered orders, per purchase month.

    Stages: purchase to approval, approval to hand-over to the carrier,
    carrier to customer, and the slack of the estimate over the actual
    delivery (positive means early).  Rows are staged orders with status
    'delivered' and a delivery date; each mean skips rows missing either
    end of its stage and is rounded half away from zero to 2 places.
    """
    rows = (_delivered(staged_orders)
            .where(F.col("order_delivered_customer_date").isNotNull())
            .select(dates.month_end("order_purchase_timestamp").alias("month_end_date"),
                    dates.day_diff("order_approved_at", "order_purchase_timestamp").alias("_a"),
                    dates.day_diff("order_delivered_carrier_date", "order_approved_at")
                    .alias("_c"),
                    dates.day_diff("order_delivered_customer_date",
                                   "order_delivered_carrier_date").alias("_d"),
                    dates.day_diff("order_estimated_delivery_date",
                                   "order_delivered_customer_date").alias("_s")))
    stages = {"_a": "approval_days", "_c": "carrier_days", "_d": "customer_days",
              "_s": "estimate_slack_days"}
    sums = [agg for c in stages for agg in (F.sum(c).alias(f"{c}_s"), F.count(c).alias(f"{c}_n"))]
    out = rows.groupBy("month_end_date").agg(F.count(F.lit(1)).alias("orders"), *sums)
    return out.select("month_end_date", "orders",
                      *[int_mean(f"{c}_s", f"{c}_n").alias(name) for c, name in stages.items()])


def customer_retention_cohorts(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Share of buyers who buy again, by month of first purchase and months since then.

    Each person is reduced to the months with a delivered purchase, so what is
    gathered per person is bounded by the calendar.
    """
    people = staged_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id")
    months = (_delivered(staged_orders)
              .select("customer_id", dates.month_end("order_purchase_timestamp").alias("_month"))
              .where(F.col("_month").isNotNull())
              .join(people, "customer_id")
              .groupBy("customer_unique_id").agg(F.collect_set("_month").alias("_months")))
    bought = months.select(F.array_min("_months").alias("cohort_month"),
                           F.explode("_months").alias("_month"))
    since = (12 * (F.year("_month") - F.year("cohort_month"))
             + F.month("_month") - F.month("cohort_month"))
    counts = (bought.groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size")))


def delay_score_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of delivery delay and review score, per month and over all months.

    The row over all months has no ``month_end_date``.  The correlation is
    NULL where delay or score does not vary.
    """
    rows = (fact.where(F.col("review_score").between(1, 5)
                       & F.col("order_delivered_customer_date").isNotNull())
            .select("month_end_date", F.col("review_score").cast("double").alias("_score"),
                    dates.day_diff("order_delivered_customer_date",
                                   "order_estimated_delivery_date").cast("double").alias("_delay")))
    varies = (F.min("_score") < F.max("_score")) & (F.min("_delay") < F.max("_delay"))
    return rows.rollup("month_end_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.when(varies, F.corr("_delay", "_score")).alias("correlation")).where("reviews > 0")


def order_history(changes: DataFrame) -> DataFrame:
    """Every state an order was in, with the time from which and until which it held.

    Of changes to an order at the same moment the last to arrive counts.  A
    change that leaves all order columns as they were starts no new state.
    Late changes take the place that the time of the change gives them.
    """
    columns = [c for c in changes.columns if c not in ("change_seq", "arrived_at", "changed_at")]
    latest = (changes.groupBy("order_id", "changed_at")
              .agg(F.max_by(F.struct(*columns), "change_seq").alias("_order")))
    in_time = Window.partitionBy("order_id").orderBy("changed_at")
    states = latest.withColumn("_before", F.lag("_order").over(in_time)).where(
        ~F.col("_order").eqNullSafe(F.col("_before")))
    return states.select("_order.*", F.col("changed_at").alias("valid_from"),
                         F.lead("changed_at").over(in_time).alias("valid_to"))


EARTH_RADIUS_KM = 6371


def _distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def delivery_by_distance(staged_orders: DataFrame, items: DataFrame, staged_customers: DataFrame,
                         sellers: DataFrame, geolocation: DataFrame, step_km: int = 100) -> DataFrame:
    """Delivery days, late share and freight of delivered lines by distance from seller to customer.

    Places are the mean points of zip prefixes.  Prefixes have five digits, so
    their points are few however many rows the geolocation table has.  Lines
    between unknown places form a group of their own.
    """
    points = materialize_once(geolocation_zip_centroids(geolocation).where("zip_code_prefix IS NOT NULL").select(
        F.col("zip_code_prefix").alias("zip"), "mean_lat", "mean_lng"))

    def placed(df: DataFrame, zip_col: str, name: str) -> DataFrame:
        near = points.select(F.col("zip").alias(zip_col), F.col("mean_lat").alias(f"{name}_lat"),
                             F.col("mean_lng").alias(f"{name}_lng"))
        return lookup_join(df, near, zip_col, "left")

    orders = _delivered(staged_orders).where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "customer_id",
        dates.delivery_days("order_purchase_timestamp", "order_delivered_customer_date").alias("_days"),
        (dates.delay_days("order_estimated_delivery_date", "order_delivered_customer_date") >= 1)
        .cast("int").alias("_late"))
    homes = placed(staged_customers.select("customer_id", "customer_zip_code_prefix"),
                   "customer_zip_code_prefix", "_to").drop("customer_zip_code_prefix")
    shops = placed(sellers.select("seller_id", "seller_zip_code_prefix"),
                   "seller_zip_code_prefix", "_from").drop("seller_zip_code_prefix")
    lines = items.distinct().select("order_id", "seller_id", "freight_value").join(orders, "order_id").join(
        homes, "customer_id")
    distance = _distance_km("_from_lat", "_from_lng", "_to_lat", "_to_lng")
    return (lookup_join(lines, shops, "seller_id", "left", bound=sellers)
            .groupBy((F.floor(distance / step_km) * step_km).cast("int").alias("distance_from_km"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg("_days").alias("avg_delivery_days"),
                 F.avg("_late").alias("late_share"), F.avg("freight_value").alias("avg_freight")))


BASKET_PART = 1000  # products of an order that meet in one group


def products_bought_together(orders: DataFrame, items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of products of the same delivered order, and how much more often than by chance they meet.

    Most orders hold a few products, whose pairs are built at once.  A larger
    order is cut into parts of about ``part`` products, and every two parts meet
    in a group of their own, so no task builds all pairs of a large order.
    """
    baskets = materialize_once(semi_join(
        items.where(F.col("product_id").isNotNull()).select("order_id", "product_id"),
        orders.where(F.col("order_status") == DELIVERED).select("order_id"), "order_id").distinct())
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("_parts"))
    total = parts.count()
    own = F.pmod(F.xxhash64("product_id"), F.col("_parts")).cast("int")
    placed = baskets.join(parts.where("_parts > 0"), "order_id").withColumn("_own", own)
    lower = placed.select("order_id", F.col("product_id").alias("_a"), F.col("_own").alias("_low"),
                          F.explode(F.sequence("_own", F.col("_parts") - 1)).alias("_high"))
    upper = placed.select("order_id", F.col("product_id").alias("_b"), F.col("_own").alias("_high"),
                          F.explode(F.sequence(F.lit(0), "_own")).alias("_low"))
    pairs = lower.join(upper, ["order_id", "_low", "_high"]).where(
        (F.col("_low") < F.col("_high")) | (F.col("_a") < F.col("_b"))).groupBy(
        F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders"))
    holding = materialize_once(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    for name in ("a", "b"):
        pairs = lookup_join(pairs, holding.select(F.col("product_id").alias(f"product_{name}"),
                                                  F.col("n").alias(f"orders_{name}")), f"product_{name}")
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", (
        F.col("orders") * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
