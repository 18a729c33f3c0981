"""Plan shape and invariants: pushdown, no Python UDF or cartesian product, sums agree."""

from __future__ import annotations

import tempfile
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from feira.jobs import insights as insight_jobs
from feira.jobs import reviews as review_jobs
from feira.jobs import sales as sales_jobs
from feira.plans import reviews_sql, sales, staging
from feira.sources.schemas import CUSTOMERS
from feira.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_columns_and_pushes_status(spark, sf001):
    src = Sources(spark, sf001)
    fact = sales.sales_fact(src.orders, src.items, src.payments, src.products, src.categories)
    plan = _plan(sales.weekly_cells(sales.rollup_lines(fact)))
    assert "EqualTo(order_status,delivered)" in plan
    assert "order_approved_at" not in plan          # unused order columns are never read
    assert "shipping_limit_date" not in plan


def test_rollup_reads_the_fact_once(spark, sf001):
    plan = _plan(sales_jobs.sales_rollup_zero_filled(spark, sf001))
    assert "order_items" not in plan                # built from the materialised cells


def test_no_python_udf_or_cartesian_product(spark, sf001):
    frames = [sales_jobs.sales_rollup_zero_filled(spark, sf001),
              sales_jobs.top_category_trend(spark, sf001),
              review_jobs.delivery_by_state_approx(spark, sf001),
              review_jobs.review_tests_report(spark, sf001),
              insight_jobs.delivered_orders_dropped(spark, sf001)]
    for df in frames:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_windows_are_partitioned(spark, sf001):
    for df in (sales_jobs.weekly_rolling_value(spark, sf001),
               sales_jobs.top_sellers_by_month(spark, sf001)):
        plan = _plan(df)
        assert "Window" in plan
        assert "SinglePartition" not in plan


def test_level_sums_agree(spark, sf001):
    src = Sources(spark, sf001)
    fact = sales.sales_fact(src.orders, src.items, src.payments, src.products, src.categories)
    rollup = sales.sales_rollup(fact).withColumn("v", F.col("total_value").cast("decimal(20,2)"))
    keys = ["frequency", "period_end_date"]
    total = rollup.where(F.col("category") == "All").select(*keys, F.col("v").alias("t"),
                                                            F.col("number_of_orders").alias("n"))
    cats = (rollup.where((F.col("category") != "All") & (F.col("seller") == "All"))
            .groupBy(*keys).agg(F.sum("v").alias("c"), F.sum("number_of_orders").alias("m")))
    sellers = (rollup.where(F.col("seller") != "All").groupBy(*keys)
               .agg(F.sum("number_of_orders").alias("s")))
    joined = total.join(cats, keys).join(sellers, keys, "left").collect()
    assert joined
    for r in joined:
        assert r.n == r.m == (r.s or 0)
        assert (r.t or 0) == (r.c or 0)
    weekly = rollup.where((F.col("category") == "All") & (F.col("frequency") == "WEEKLY"))
    monthly = rollup.where((F.col("category") == "All") & (F.col("frequency") == "MONTHLY"))
    assert weekly.agg(F.sum("v")).first()[0] == monthly.agg(F.sum("v")).first()[0]


def test_extra_payment_changes_fact_not_rollup(spark, sf001):
    src = Sources(spark, sf001)
    extra = (src.payments.where(F.col("payment_sequential") == 1)
             .withColumn("payment_sequential", F.lit(99)))
    more = src.payments.unionByName(extra)
    base_fact = sales.sales_fact(src.orders, src.items, src.payments, src.products, src.categories)
    more_fact = sales.sales_fact(src.orders, src.items, more, src.products, src.categories)
    assert more_fact.count() > base_fact.count()
    a = sales.sales_rollup(base_fact).exceptAll(sales.sales_rollup(more_fact)).count()
    assert a == 0


def test_rollup_survives_repartitioning(spark, sf001):
    src = Sources(spark, sf001)
    fact = sales.sales_fact(src.orders, src.items, src.payments, src.products, src.categories)
    one = sales.sales_rollup(fact)
    two = sales.sales_rollup(fact.repartition(13, F.rand(5)))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_spine_has_no_holes(spark, sf001):
    spine = sales_jobs.category_week_spine(spark, sf001)
    per_cat = spine.groupBy("category", "first_week", "last_week").agg(F.count("*").alias("n"))
    for r in per_cat.collect():
        assert r.n == (r.last_week - r.first_week).days // 7 + 1


def test_reruns_leave_identical_tables(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-")
    first = Counter(sales_jobs.run_sales_fact(spark, sf0001, f"{target}/fact").collect())
    second = Counter(sales_jobs.run_sales_fact(spark, sf0001, f"{target}/fact").collect())
    assert first == second and sum(first.values()) > 0
    models, _ = review_jobs.run_review_models(spark, sf0001, f"{target}/reviews",
                                                     strict=False)
    before = {k: Counter(v.collect()) for k, v in models.items() if not k.startswith("staged")}
    models, _ = review_jobs.run_review_models(spark, sf0001, f"{target}/reviews",
                                                     strict=False)
    after = {k: Counter(v.collect()) for k, v in models.items() if not k.startswith("staged")}
    assert before == after


def test_only_bounded_lookups_are_broadcast(spark, sf001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        src = Sources(spark, sf001)
        fact = sales.sales_fact(src.orders, src.items, src.payments, src.products,
                                src.categories)
        plan = _plan(fact)
        review = _plan(review_jobs.delivery_by_state_approx(spark, sf001))
    finally:
        spark.conf.set(key, old)
    assert "SortMergeJoin [order_id" in plan          # orders, lines, payments are shuffled
    assert plan.count("BroadcastExchange") == 2        # products and category names only
    assert "SortMergeJoin [order_purchase_date" not in review
    assert "SortMergeJoin [iso_code" not in review


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    plan = _plan(review_jobs.staged_reviews(spark, sf001))
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(review_id")


def test_hot_customer_id_matches_sql(spark):
    # Made-up customers: one id carries a third of all rows with varying payloads.
    rows = [("hot", f"p{i % 7}", f"{i % 5:05d}", f"city {i % 3}", ["SP", "rj", None][i % 3])
            for i in range(300)]
    rows += [(f"c{i}", f"u{i}", f"{i:05d}", "town", "SP") for i in range(600)]
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, CUSTOMERS).write.parquet(f"{folder}/shop_customers.parquet")
    got = staging.staged_customers(spark.read.schema(CUSTOMERS).parquet(
        f"{folder}/shop_customers.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_customers AS SELECT * FROM "
                f"read_parquet('{folder}/shop_customers.parquet/*.parquet')")
    want = con.execute(reviews_sql.STAGED_CUSTOMERS).fetchall()
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    assert got.where(F.col("customer_id") == "hot").count() == 7
