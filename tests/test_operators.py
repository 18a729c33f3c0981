"""Generic quality, profiling and join operators on small made-up rows."""

from __future__ import annotations

from feira.operators import profiling, quality
from feira.operators.joins import anti_join, broadcast_if_small, semi_join


def test_quality_checks(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 3)], "k string, v int")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert quality.check_not_null(child, "v").count() == 1
    assert [(r.k, r.rows) for r in quality.check_unique(child, "k").collect()] == [("a", 2)]
    assert [(r.v, r.rows) for r in quality.check_accepted_values(child, "v", [1, 3]).collect()] \
        == [(2, 1)]
    rel = quality.check_relationship(child, "k", parent, "k").collect()
    assert [(r.key_value, r.rows) for r in rel] == [("b", 1)]          # NULL child keys skipped
    orphans = sorted((r.k or "") for r in quality.check_orphans(child, parent, "k").collect())
    assert orphans == ["", "b"]                                          # NULL keys are orphans
    assert quality.check_not_empty(child).count() == 0
    assert [r.total_rows for r in quality.check_not_empty(child.limit(0)).collect()] == [0]
    late = spark.createDataFrame([(1, 0), (1, 1), (1, None), (2, 1)], "a int, b int")
    assert quality.check_time_order(late, "a", "b").count() == 2


def test_profiles(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", None), (None, 3.0), ("", 5.0)],
                               "s string, d double")
    shape = profiling.table_shape(df, "t").first()
    assert (shape.table_name, shape.row_count, shape.column_count) == ("t", 4, 2)
    nulls = {r.column_name: r.nulls for r in profiling.null_counts(df, "t").collect()}
    assert nulls == {"s": 1, "d": 1}                                     # "" is not NULL
    desc = profiling.describe_numeric(df, "t").first()
    assert (desc["column_name"], desc["count"], desc["mean"], desc["min"], desc["max"]) == (
        "d", 3, 3.0, 1.0, 5.0)
    assert abs(desc.stddev - 2.0) < 1e-12
    counts = {(r.column_name, r.value): r.rows for r in
              profiling.value_counts(df, "t", ["s"]).collect()}
    assert counts == {("s", "x"): 2, ("s", None): 1, ("s", ""): 1}
    one = profiling.describe_numeric(df.limit(1), "t").first()
    assert one["count"] == 1 and one["stddev"] is None


def test_joins(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    keys = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.v for r in semi_join(left, keys, "k").collect()] == [1]
    assert sorted(r.v for r in anti_join(left, keys, "k").collect()) == [2, 3]
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        known = spark.range(2).selectExpr("CAST(id AS STRING) AS k")     # size is known
        small = left.join(broadcast_if_small(known), "k")._jdf.queryExecution()
        capped = left.join(broadcast_if_small(known, limit=0), "k")._jdf.queryExecution()
        unknown = left.join(broadcast_if_small(keys), "k")._jdf.queryExecution()
        assert "BroadcastHashJoin" in small.executedPlan().toString()
        assert "BroadcastHashJoin" not in capped.executedPlan().toString()
        assert "BroadcastHashJoin" not in unknown.executedPlan().toString()
    finally:
        spark.conf.set(key, old)
