"""Sales branch: the delivered-sales fact and the gap-filled sales rollups.

The fact holds one row per delivered order line and payment.  The rollup
removes the payment fan-out again, fills each category's empty sales weeks,
and aggregates weekly and monthly at three levels: overall, per category and
per category and seller.

Scale plan.  The fact joins lines to translated products first (lines are
narrow, untranslated lines drop out before the big shuffle), then orders,
lines and payments on ``order_id`` so those three share one hash
partitioning, and the rollup's repeat removal (which includes ``order_id``)
reuses it without another shuffle.  Queries built straight from the raw
tables use repeat-free lines (:func:`lines_of_orders`): payments only decide
which orders count, so they are a semi-join and the fan-out is never built.
The rollup reduces lines to one row per week, category and seller with sums
and counts (partial aggregation before the shuffle absorbs hot sellers),
materialises that table once, and does gap filling, frequency expansion and
grouping sets on it.  Means are computed from sums and counts at the very
end, never as means of means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.labels import ALL
from feira.functions.numbers import int_mean, item_total, money_sum, round_money
from feira.operators.aggregates import (exact_quantiles_by, grouping_sets_agg, top_keys,
                                        top_per_group)
from feira.operators.joins import lookup_join, semi_join
from feira.session import materialize_once
from feira.operators.timeseries import (date_spine, expand_frequencies, forward_fill,
                                        gap_keys, rolling_mean, series_span)

DELIVERED = "delivered"

FACT_COLUMNS = [
    "order_id", "product_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_purchase_date", "delivery_time_in_days",
    "week_end_date", "month_end_date", "order_item_id", "seller_id", "price",
    "freight_value", "total_price", "product_category_name", "payment_sequential",
    "payment_type", "payment_value",
]

# The fact repeats each line once per payment; these columns identify a line
# for the rollup, and rows equal in all of them count once.
LINE_COLUMNS = [
    "week_end_date", "product_category_name", "seller_id", "customer_id",
    "delivery_time_in_days", "order_id", "order_item_id", "freight_value", "total_price",
]

ROLLUP_KEYS = ["period_end_date", "frequency", "category", "seller"]
ROLLUP_COLUMNS = [
    *ROLLUP_KEYS, "number_of_customers", "average_delivery_time_in_days",
    "number_of_orders", "item_inventory", "total_transport_price", "total_value",
]

LEVELS = ("total", "category", "seller")
FREQUENCIES = ("WEEKLY", "MONTHLY")


def translated_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with an English category; NULL and untranslated categories drop."""
    names = categories.select("product_category_name", "product_category_name_english")
    return (lookup_join(products.select("product_id", "product_category_name"), names,
                        "product_category_name")
            .select("product_id", F.col("product_category_name_english")
                    .alias("product_category_name")))


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly, with the fact's order columns."""
    return orders.where(F.col("order_status") == status).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date")


def translated_lines(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines with the English category; lines of untranslated products drop."""
    return lines_with_category(items, translated_products(products, categories), products)


def lines_with_category(items: DataFrame, translated: DataFrame,
                        products: DataFrame | None = None) -> DataFrame:
    """Order lines joined to already translated products (see :func:`translated_products`).

    A product has one English category at most, so the products themselves
    bound the size of ``translated``.
    """
    if products is not None:
        products = products.select("product_id", "product_category_name")
    return lookup_join(
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                     "freight_value"),
        translated, "product_id", bound=products)


def _with_calendar(joined: DataFrame) -> DataFrame:
    purchase_day = dates.to_day("order_purchase_timestamp")
    return joined.select(
        "*",
        purchase_day.alias("order_purchase_date"),
        dates.delivery_days("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_time_in_days"),
        dates.sales_week_end(purchase_day).alias("week_end_date"),
        dates.month_end(purchase_day).alias("month_end_date"),
        item_total("price", "freight_value").alias("total_price"))


def sales_fact(orders: DataFrame, items: DataFrame, payments: DataFrame,
               products: DataFrame, categories: DataFrame,
               status: str = DELIVERED) -> DataFrame:
    """Delivered order x line x payment rows with calendar fields and English category.

    Only orders whose status equals ``status`` exactly are kept.  All joins
    are inner equi-joins, so lines without a translated product, orders
    without lines and orders without payments drop out.
    """
    paid = payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
    joined = (delivered_orders(orders, status)
              .join(translated_lines(items, products, categories), "order_id")
              .join(paid, "order_id"))
    return _with_calendar(joined).select(*FACT_COLUMNS)


def paid_delivered_orders(orders: DataFrame, payments: DataFrame,
                          status: str = DELIVERED) -> DataFrame:
    """Delivered orders that have at least one payment (a semi-join, no fan-out)."""
    return delivered_orders(orders, status).join(payments.select("order_id"), "order_id",
                                                 "left_semi")


def lines_of_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Repeat-free sales lines from paid delivered orders and translated lines.

    The same rows as :func:`rollup_lines` over the fact: payments only decide
    which orders count, so the payment fan-out is never built.  Works on a
    stream of lines against static orders as well.
    """
    joined = _with_calendar(orders.join(lines, "order_id"))
    return (joined.select(*LINE_COLUMNS)
            .where(F.col("week_end_date").isNotNull() &
                   F.col("product_category_name").isNotNull())
            .dropDuplicates())


def rollup_lines(fact: DataFrame) -> DataFrame:
    """Repeat-free sales lines: the payment fan-out removed, NULL week or category dropped."""
    return (fact.select(*LINE_COLUMNS)
            .where(F.col("week_end_date").isNotNull() &
                   F.col("product_category_name").isNotNull())
            .distinct())


CELL_MEASURES = ("rows", "customers", "orders", "days_sum", "days_n", "inventory", "freight",
                 "value")


def _cell_measures() -> list:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("customer_id").alias("customers"),
        F.count("order_id").alias("orders"),
        F.sum("delivery_time_in_days").cast("long").alias("days_sum"),
        F.count("delivery_time_in_days").alias("days_n"),
        F.sum("order_item_id").cast("long").alias("inventory"),
        money_sum("freight_value").alias("freight"),
        money_sum("total_price").alias("value"),
    ]


def weekly_cells(lines: DataFrame, with_sellers: bool = True) -> DataFrame:
    """Sums and counts per sales week, category and (optionally) seller."""
    keys = ["week_end_date", F.col("product_category_name").alias("category")]
    if with_sellers:
        keys.append(F.col("seller_id").alias("seller"))
    cells = lines.groupBy(*keys).agg(*_cell_measures())
    return cells if with_sellers else cells.withColumn("seller", F.lit(None).cast("string"))


def gap_cells(cells: DataFrame) -> DataFrame:
    """One empty row for each week inside a category's span that has no sale.

    The week spine runs per category from its first to its last week; a gap
    row has no seller, counts nothing and has NULL sums.
    """
    spine = date_spine(series_span(cells, ["category"], "week_end_date"), ["category"],
                       "week_end_date")
    gaps = gap_keys(spine.select("category", "week_end_date"), cells,
                    ["category", "week_end_date"])
    return gaps.select(
        "week_end_date", "category", F.lit(None).cast("string").alias("seller"),
        F.lit(1).cast("long").alias("rows"), F.lit(0).cast("long").alias("customers"),
        F.lit(0).cast("long").alias("orders"), F.lit(None).cast("long").alias("days_sum"),
        F.lit(0).cast("long").alias("days_n"), F.lit(None).cast("long").alias("inventory"),
        F.lit(None).cast("decimal(28,2)").alias("freight"),
        F.lit(None).cast("decimal(28,2)").alias("value"))


def sales_rollup(fact: DataFrame, zero_filled: bool = False,
                 levels: Sequence[str] = LEVELS,
                 frequencies: Sequence[str] = FREQUENCIES) -> DataFrame:
    """Weekly and monthly sales measures per total, category and seller, from the fact.

    ``zero_filled`` gives the analysis variant: missing delivery days, line
    numbers, freight and value count as 0 (gap rows included), so sums are
    never NULL and the mean is over all rows of the group.  ``levels`` and
    ``frequencies`` restrict the output to some grouping levels and
    frequencies without computing the others.
    """
    return rollup_from_lines(rollup_lines(fact), zero_filled, levels, frequencies)


def rollup_from_lines(lines: DataFrame, zero_filled: bool = False,
                      levels: Sequence[str] = LEVELS,
                      frequencies: Sequence[str] = FREQUENCIES) -> DataFrame:
    """The rollup from repeat-free sales lines (:func:`rollup_lines`, :func:`lines_of_orders`)."""
    levels = [lv for lv in LEVELS if lv in levels]
    cells = weekly_cells(lines, with_sellers="seller" in levels)
    if "total" in levels or "category" in levels:
        # The cells feed the week spans, the gap anti-join and the union;
        # computing them once keeps the upstream joins from running three times.
        cells = materialize_once(cells)
    return rollup_from_cells(cells, zero_filled, levels, frequencies)


def rollup_from_cells(cells: DataFrame, zero_filled: bool = False,
                      levels: Sequence[str] = LEVELS,
                      frequencies: Sequence[str] = FREQUENCIES) -> DataFrame:
    """The rollup from week x category x seller cells (see :func:`weekly_cells`).

    Cells hold sums and counts only, so they can be maintained incrementally
    and merged; gap weeks, frequencies and grouping levels are derived here.
    """
    levels = [lv for lv in LEVELS if lv in levels]
    if "total" in levels or "category" in levels:
        cells = cells.unionByName(gap_cells(cells))
    expanded = expand_frequencies(cells, "week_end_date", frequencies=frequencies)
    sets = {"total": [], "category": ["category"], "seller": ["category", "seller"]}
    measures = [F.sum(c).alias(c) for c in CELL_MEASURES]
    agg = grouping_sets_agg(expanded, ["period_end_date", "frequency"],
                            [sets[lv] for lv in levels], measures,
                            drop_null_groups=["seller"] if "seller" in levels else ())
    if "seller" not in agg.columns:
        agg = agg.withColumn("seller", F.lit(ALL))
    if "category" not in agg.columns:
        agg = agg.withColumn("category", F.lit(ALL))
    if zero_filled:
        mean = int_mean(F.coalesce(F.col("days_sum"), F.lit(0)), F.col("rows"))
        inventory = F.coalesce(F.col("inventory"), F.lit(0))
        freight = F.coalesce(F.col("freight"), F.lit(0))
        value = F.coalesce(F.col("value"), F.lit(0))
    else:
        mean = int_mean(F.col("days_sum"), F.col("days_n"))
        inventory, freight, value = F.col("inventory"), F.col("freight"), F.col("value")
    return agg.select(
        *ROLLUP_KEYS,
        F.col("customers").cast("long").alias("number_of_customers"),
        mean.alias("average_delivery_time_in_days"),
        F.col("orders").cast("long").alias("number_of_orders"),
        inventory.cast("long").alias("item_inventory"),
        round_money(freight).alias("total_transport_price"),
        round_money(value).alias("total_value"))


def weekly_category_sales(lines: DataFrame) -> DataFrame:
    """Weekly value and order count per category, empty weeks of its span included."""
    rollup = rollup_from_lines(lines, levels=("category",), frequencies=("WEEKLY",))
    return rollup.select(F.col("period_end_date").alias("week_end_date"), "category",
                         "number_of_orders", "total_value")


def category_week_spine(lines: DataFrame) -> DataFrame:
    """Each category's sales weeks from first to last, flagging weeks without a sale."""
    per_week = materialize_once(
        lines
        .groupBy(F.col("product_category_name").alias("category"), "week_end_date")
        .agg(F.count(F.lit(1)).alias("line_rows")))
    spine = date_spine(series_span(per_week, ["category"], "week_end_date"), ["category"],
                       "week_end_date")
    return (spine.join(per_week, ["category", "week_end_date"], "left")
            .select("category", "week_end_date", "first_week", "last_week",
                    F.coalesce(F.col("line_rows"), F.lit(0)).cast("long").alias("line_rows"))
            .withColumn("is_interpolated", F.col("line_rows") == 0))


def category_monthly_sales_seller_level(lines: DataFrame) -> DataFrame:
    """Monthly value, line count and line-number sum per category and seller."""
    rollup = rollup_from_lines(lines, levels=("seller",), frequencies=("MONTHLY",))
    return rollup.select("period_end_date", "category", "seller", "number_of_orders",
                         "item_inventory", "total_value")


def slice_rollup(rollup: DataFrame, frequency: str | None = None, category: str | None = None,
                 seller: str | None = None, exclude_category: str | None = None,
                 exclude_seller: str | None = None) -> DataFrame:
    """Pick one level of a rollup by equality and inequality on its labels."""
    cond = F.lit(True)
    for col, value in (("frequency", frequency), ("category", category), ("seller", seller)):
        if value is not None:
            cond = cond & (F.col(col) == value)
    for col, value in (("category", exclude_category), ("seller", exclude_seller)):
        if value is not None:
            cond = cond & (F.col(col) != value)
    return rollup.where(cond)


def sorted_head(rollup: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rollup rows in key order, for inspection."""
    return rollup.orderBy(*ROLLUP_KEYS).limit(n)


def category_share_of_month(lines: DataFrame) -> DataFrame:
    """Each category's share of the month's total value."""
    rollup = rollup_from_lines(lines, levels=("total", "category"), frequencies=("MONTHLY",))
    month = Window.partitionBy("period_end_date")
    total = F.max(F.when(F.col("category") == ALL, F.col("total_value"))).over(month)
    return (rollup.withColumn("_total", total)
            .where(F.col("category") != ALL)
            .select("period_end_date", "category", "total_value",
                    F.when(F.col("_total") != 0, F.col("total_value") / F.col("_total"))
                    .alias("share")))


def top_category_trend(lines: DataFrame, k: int = 20) -> DataFrame:
    """Monthly value series (zero-filled) of the ``k`` categories with the largest total."""
    monthly = rollup_from_lines(lines, zero_filled=True, levels=("category",),
                           frequencies=("MONTHLY",))
    ranked = monthly.withColumn("_value", F.col("total_value").cast("decimal(38,2)"))
    best = top_keys(ranked, "category", "_value", k).select("category")
    return semi_join(monthly, best, "category").select("period_end_date", "category",
                                                       "total_value")


def monthly_forward_filled(lines: DataFrame) -> DataFrame:
    """Monthly value per category and overall, empty months carried forward."""
    monthly = rollup_from_lines(lines, zero_filled=True, levels=("total", "category"),
                           frequencies=("MONTHLY",))
    filled = forward_fill(monthly, ["frequency", "category", "seller"], "period_end_date",
                          "total_value", "total_value_filled")
    return filled.select(*ROLLUP_KEYS, "total_value", "total_value_filled")


def weekly_rolling_value(lines: DataFrame, days: int = 22) -> DataFrame:
    """Trailing four-week (22-day inclusive) mean of weekly value per category and overall."""
    weekly = rollup_from_lines(lines, zero_filled=True, levels=("total", "category"),
                          frequencies=("WEEKLY",))
    rolled = rolling_mean(weekly, ["frequency", "category", "seller"], "period_end_date",
                          "total_value", "total_value_rolled", days=days)
    return rolled.select(*ROLLUP_KEYS, "total_value", "total_value_rolled")


def top_sellers_by_month(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the largest value in each month (by sales-week month)."""
    lines = lines.where(F.col("seller_id").isNotNull())
    per_seller = (lines.groupBy(dates.month_end("week_end_date").alias("month_end_date"),
                                "seller_id")
                  .agg(money_sum("total_price").alias("_value")))
    ranked = top_per_group(per_seller, ["month_end_date"],
                           [F.col("_value").desc_nulls_last(), F.col("seller_id").asc()], k)
    return ranked.select("month_end_date", F.col("rank").cast("int").alias("rank"),
                         "seller_id", round_money("_value").alias("total_value"))


def sales_by_seller_state(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Monthly line count and value per seller state (unknown sellers drop)."""
    per_seller = (lines
                  .groupBy(dates.month_end("week_end_date").alias("month_end_date"),
                           "seller_id")
                  .agg(F.count(F.lit(1)).alias("_lines"),
                       money_sum("total_price").alias("_value")))
    located = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
    return (located.groupBy("month_end_date", "seller_state")
            .agg(F.sum("_lines").cast("long").alias("lines"),
                 round_money(F.sum("_value")).alias("total_value")))


def delivery_days_quantiles_by_category(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of delivery days per category."""
    lines = lines.where(F.col("delivery_time_in_days").isNotNull())
    keyed = lines.select(F.col("product_category_name").alias("category"),
                         "delivery_time_in_days")
    sketch = F.percentile_approx("delivery_time_in_days", [0.1, 0.5, 0.9], accuracy)
    agg = keyed.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), sketch.alias("_q"))
    return agg.select("category", "lines",
                      *[F.col("_q")[i].cast("int").alias(c)
                        for i, c in enumerate(("p10", "p50", "p90"))])


def delivery_days_exact_quantiles_by_category(lines: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of delivery days per category.

    Same rows as :func:`delivery_days_quantiles_by_category`; each quantile
    is the value at position ceil(q n), found from a per-category histogram
    of day values, so no category's lines are sorted together.
    """
    lines = lines.where(F.col("delivery_time_in_days").isNotNull())
    keyed = lines.select(F.col("product_category_name").alias("category"),
                         "delivery_time_in_days")
    out = exact_quantiles_by(keyed, ["category"], "delivery_time_in_days", [0.1, 0.5, 0.9],
                             ["p10", "p50", "p90"], "lines")
    return out.select("category", "lines", *[F.col(c).cast("int").alias(c)
                                             for c in ("p10", "p50", "p90")])
