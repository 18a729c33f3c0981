"""CSV reading and loading, seeds, table replacement and safe casts on small made-up files."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from feira.jobs import loading
from feira.plans.sales import slice_rollup
from feira.plans.staging import safe_cast
from feira.sources.csv import read_csv_typed, read_seed, write_csv
from feira.sources.schemas import ORDER_REVIEWS, RAW_SCHEMAS
from feira.sources.sinks import materialize, overwrite_table
from feira.sources.tables import read_table, scan_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_csv_edge_cases(spark):
    # Made-up review rows: a quoted line break, doubled quotes, accents and an emoji,
    # an empty quoted score and an empty unquoted (NULL) title.
    path = os.path.join(_scratch(), "reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,"",,"linha um\nlinha dois, ""ótimo"" 😀",2018-02-01 00:00:00,'
                "2018-02-02 10:11:12\n")
        f.write('r2,o2, 5,"Título",,2018-02-03 00:00:00,\n')
    rows = read_csv_typed(spark, path, ORDER_REVIEWS).collect()
    assert len(rows) == 2
    r1, r2 = sorted(rows, key=lambda r: r.review_id)
    assert r1.review_score == "" and r1.review_comment_title is None
    assert r1.review_comment_message == 'linha um\nlinha dois, "ótimo" 😀'
    assert r2.review_score == " 5" and r2.review_comment_title == "Título"
    assert r2.review_answer_timestamp is None


def test_header_only_file_is_empty(spark):
    path = os.path.join(_scratch(), "empty.csv")
    with open(path, "w") as f:
        f.write("state,iso_code,region\n")
    assert read_seed(spark, path).count() == 0


def test_seed_keeps_accents_and_zero_padded_text(spark):
    path = os.path.join(_scratch(), "states.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("state,iso_code,region\nSão Paulo,BR-SP,Sudeste\nParaíba,BR-PB,Nordeste\n")
    assert sorted(r.state for r in read_seed(spark, path).collect()) == ["Paraíba", "São Paulo"]


def test_write_then_load_round_trip(spark, odd):
    csv_dir, target = _scratch(), _scratch()
    for name in ("order_reviews", "shop_customers", "geolocation"):
        write_csv(read_table(spark, odd, name), f"{csv_dir}/{name}.csv")
    shapes = loading.load_raw_files(spark, csv_dir, target,
                                    ["order_reviews", "shop_customers", "geolocation"]).collect()
    for row in shapes:
        original = read_table(spark, odd, row.table_name)
        loaded = spark.read.parquet(f"{target}/{row.table_name}")
        assert row.rows == original.count() and row.columns == len(RAW_SCHEMAS[row.table_name])
        assert Counter(loaded.collect()) == Counter(original.collect())
    zips = spark.read.parquet(f"{target}/shop_customers").where(
        F.col("customer_zip_code_prefix").startswith("0")).count()
    assert zips > 0


def test_overwrite_replaces_whole_table(spark):
    path = os.path.join(_scratch(), "t")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(3, "c")], "k int, v string")
    overwrite_table(a, path, name="replaced_table")
    overwrite_table(b, path, name="replaced_table")
    got = overwrite_table(b, path, name="replaced_table")
    assert [tuple(r) for r in got.collect()] == [(3, "c")]
    assert [tuple(r) for r in scan_table(spark, "replaced_table").collect()] == [(3, "c")]
    view = materialize(a, "small_view")
    assert view.count() == 2 and spark.table("small_view").count() == 2


def test_safe_cast_and_slice(spark):
    df = spark.createDataFrame([("4", "2018-02-30"), ("x", "2018-02-28")], "s string, d string")
    rows = safe_cast(df, {"s": "int", "d": "date"}).collect()
    assert [(r.s, r.d) for r in rows] == [(4, None), (None, dt.date(2018, 2, 28))]
    rollup = spark.createDataFrame(
        [("WEEKLY", "All", "All"), ("WEEKLY", "toys", "All"), ("MONTHLY", "toys", "s1")],
        "frequency string, category string, seller string")
    picked = slice_rollup(rollup, frequency="WEEKLY", seller="All", exclude_category="All")
    assert [tuple(r) for r in picked.collect()] == [("WEEKLY", "toys", "All")]


def test_dataset_registry_lists_every_entry_point():
    from feira.jobs import datasets
    found = datasets()
    assert {"sales_rollup", "delivery_by_state", "repeat_buyers", "null_counts"} <= set(found)
    assert all(fn.__doc__ for fn in found.values())


def test_dataset_command_stores_a_table(spark, sf0001):
    target = os.path.join(_scratch(), "out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "feira.jobs", "order_status_by_month", sf0001, target],
                   cwd=repo, check=True, capture_output=True, timeout=600)
    stored = spark.read.parquet(target)
    assert stored.columns == ["month_end_date", "order_status", "orders"]
    assert stored.agg(F.sum("orders")).first()[0] == \
        read_table(spark, sf0001, "shop_orders").distinct().count()
