"""Streaming jobs on made-up arrivals: late rows, replacements and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from feira.sources.schemas import ORDER_CHANGES, RAW_SCHEMAS
from feira.streaming import staging as streams
from feira.streaming import upsert
from feira.streaming.sources import file_stream, run_to_end


def ts(day, hour=0):
    return dt.datetime(2018, 3, day, hour)


def _arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
        f"{folder}/in/{name}")


def test_reviews_upsert_replaces_by_order_and_survives_restart(spark):
    run = tempfile.mkdtemp(prefix="run-")
    # Made-up reviews: the second arrival repeats a pair with a lower score, which must win.
    first = [("r1", "o1", "5", None, None, ts(2), ts(3)),
             ("r2", "o2", "x", None, None, ts(2), ts(3))]
    second = [("r1", "o1", "3", None, None, ts(4), ts(5)),
              ("r1", "o1", "5", None, None, ts(2), ts(3)),
              ("r3", "o3", "4", None, None, ts(1), None)]
    for rows in (first, second):
        _arrive(spark, run, "order_reviews", rows)
        stream = file_stream(spark, f"{run}/in/order_reviews", "order_reviews",
                             files_per_trigger=1)
        run_to_end(streams.start_reviews_staging(stream, f"{run}/out", f"{run}/ck"))
    got = {(r.review_id, r.order_id): (r.review_score, r.review_score_desc)
           for r in upsert.read_current(spark, f"{run}/out", streams.REVIEW_KEYS).collect()}
    assert got == {("r1", "o1"): (3, "Neutral"), ("r2", "o2"): (None, "no review"),
                   ("r3", "o3"): (4, "Satisfied")}


def test_orders_staging_drops_late_repeats_and_counts_days(spark):
    run = tempfile.mkdtemp(prefix="run-")
    a = ("o1", "c1", "delivered", ts(1, 10), None, None, ts(5), ts(9))
    b = ("o2", "c2", "delivered", ts(1, 23), None, None, None, ts(9))
    stale = ("o2", "c2", "shipped", ts(1, 23), None, None, None, ts(9))
    old = ("o0", "c0", "delivered", dt.datetime(2016, 1, 1), None, None, None, ts(9))
    for rows in ([a, b], [a, stale, old], [b]):
        _arrive(spark, run, "shop_orders", rows)
        stream = file_stream(spark, f"{run}/in/shop_orders", "shop_orders", files_per_trigger=1)
        run_to_end(streams.start_orders_staging(stream, f"{run}/staged", f"{run}/ck1"))
        run_to_end(streams.start_daily_delivered(stream, f"{run}/daily", f"{run}/ck2"))
    staged = spark.read.parquet(f"{run}/staged")
    assert staged.count() == 4                       # a, b, the stale copy and the late row
    daily = {r.purchase_date: r.delivered_orders for r in
             upsert.read_current(spark, f"{run}/daily", ["purchase_date"]).collect()}
    assert daily == {dt.date(2018, 3, 1): 2, dt.date(2016, 1, 1): 1}


def test_orders_upsert_keeps_newest_version(spark):
    run = tempfile.mkdtemp(prefix="run-")
    # Made-up changes: number, arrival, time of the change, then the order after it.
    shipped = (1, ts(2), ts(2), "o1", "c1", "shipped", ts(1), ts(1, 2), ts(2), None, ts(9))
    canceled = (3, ts(7), ts(6), "o1", None, "canceled", ts(1), None, None, None, ts(9))
    mistaken = (2, ts(6), ts(6), "o1", "c1", "delivered", ts(1), ts(1, 2), ts(2), ts(6), ts(9))
    late = (4, ts(20), ts(3), "o1", "c1", "shipped", ts(1), ts(1, 2), ts(3), None, ts(9))
    for rows in ([shipped], [canceled], [mistaken, late], [canceled]):
        spark.createDataFrame(rows, ORDER_CHANGES).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = file_stream(spark, f"{run}/in", ORDER_CHANGES, files_per_trigger=1)
        current = streams.orders_upsert_stream(spark, stream, f"{run}/out", f"{run}/ck")
    assert [tuple(r) for r in current.collect()] == [(*canceled[3:], canceled[2])]


def test_compaction_then_more_arrivals(spark):
    run = tempfile.mkdtemp(prefix="run-")
    # Made-up reviews arriving in three files, with a compaction after the second.
    arrivals = [[("r1", "o1", "5", None, None, ts(2), ts(3))],
                [("r2", "o2", "4", None, None, ts(2), ts(3))],
                [("r1", "o1", "1", None, None, ts(6), ts(7))]]
    for i, rows in enumerate(arrivals):
        _arrive(spark, run, "order_reviews", rows)
        stream = file_stream(spark, f"{run}/in/order_reviews", "order_reviews",
                             files_per_trigger=1)
        run_to_end(streams.start_reviews_staging(stream, f"{run}/out", f"{run}/ck"))
        if i == 1:
            compacted = upsert.compact(spark, f"{run}/out", streams.REVIEW_KEYS)
            assert compacted.count() == 2
            assert upsert.latest_snapshot(spark, f"{run}/out") is not None
    got = {r.review_id: r.review_score for r in
           upsert.read_current(spark, f"{run}/out", streams.REVIEW_KEYS).collect()}
    assert got == {"r1": 1, "r2": 4}


def test_current_table_before_any_batch(spark):
    run = tempfile.mkdtemp(prefix="run-")
    empty = upsert.read_current(spark, f"{run}/out", ["k"], schema="k string, v int")
    assert empty.count() == 0 and empty.columns == ["k", "v"]
    with pytest.raises(FileNotFoundError):
        upsert.read_current(spark, f"{run}/out", ["k"])
