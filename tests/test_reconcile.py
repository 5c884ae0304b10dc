"""Comparisons of tables and of feed rows with their source, on rows made up for the test."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from turnstile import runs
from turnstile.operators.arrivals import late_arrival_profile, timed_arrivals
from turnstile.operators.reconcile import feed_differences, row_differences
from turnstile.plans.marts import sales_by_segment_at_purchase
from turnstile.sources.schemas import FEED_TABLE_SCHEMA

AT = dt.datetime(2026, 1, 5, 12)
SALE = "sale_id long, listing_id long, seller_id long, buyer_id long, event_id long, date_id int, " \
       "quantity_sold short, price_paid decimal(8,2), commission decimal(8,2), sale_at timestamp_ntz"


def test_row_differences_count_repeats_and_treat_null_as_a_value(spark):
    schema = "id long, v string"
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "x"), (None, "y")], schema)
    right = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (None, "x"), (4, "n")], schema)
    got = {tuple(r) for r in row_differences(left, right, "id").collect()}
    assert got == {(2, 2, 1), (None, 2, 1), (4, 0, 1)}


def test_row_differences_tell_null_from_text_and_shuffle_no_wide_rows(spark, shuffled_bytes):
    texts = [f"repeat('text {i} ', 10) t{i}" for i in range(8)]
    left = spark.range(5000).selectExpr("id", "if(id = 3, null, 'null') v", "timestamp_ntz'2026-01-05 12:00:00.000001' at", *texts)
    right = left.selectExpr("id", "if(id = 4, null, 'null') v", "if(id = 9, timestamp_ntz'2026-01-05 12:00:00.000002', at) at",
                            *left.columns[3:])
    found = row_differences(left, right, "id")
    assert {r["id"] for r in found.collect()} == {3, 4, 9}
    assert shuffled_bytes(found) < 10000 * 100


def test_feed_rows_are_compared_with_every_row_of_their_sale(spark):
    price = Decimal("10.00")

    def sale(sale_id, date_id=1, quantity=2, commission=Decimal("1.00")):
        return (sale_id, 5, 6, 7, 8, date_id, quantity, price, commission, AT)

    def fed(sale_id, day=20260105, quantity=2, commission=Decimal("1.00")):
        return ("f", sale_id, 5, 6, 7, 8, day, quantity, price, commission, AT, AT)

    sales = spark.createDataFrame([
        sale(1), sale(2), sale(3), sale(3, quantity=9, commission=Decimal("3.00")), sale(4, None), sale(5, None)], SALE)
    days = spark.createDataFrame([(1, dt.date(2026, 1, 5))], "date_id int, date date")
    feed = spark.createDataFrame([
        fed(1), fed(2, quantity=3), fed(2, day=20260106), fed(3, quantity=9), fed(3, commission=None),
        fed(4, None), fed(5, 20261399), fed(9), fed(None)], FEED_TABLE_SCHEMA)
    got = Counter((r["sale_id"], r["status"], r["differs"]) for r in feed_differences(feed, sales, days).collect())
    assert got == Counter([(2, "different", "qty_sold"), (2, "different", "date_id"), (3, "different", ""),
                           (3, "different", "commission"), (5, "different", "date_id"),
                           (9, "missing", None), (None, "missing", None)])


def test_late_sales_are_missed_unless_the_lookback_covers_them(spark):
    day = dt.timedelta(days=1)
    sales = spark.createDataFrame(
        [(1, AT), (2, AT + 4 * day), (3, AT), (4, AT + 4 * day), (5, None), (6, AT + 90 * day)],
        "salesid long, saletime timestamp_ntz")
    arrivals = spark.createDataFrame(
        [(1, AT), (2, AT + 4 * day), (3, AT + 5 * day), (4, AT + 5 * day), (5, AT), (6, AT)],
        "salesid long, arrived_at timestamp_ntz")
    got = {(r[0], r[1]): (r[2], r[3]) for r in late_arrival_profile(timed_arrivals(sales, arrivals), (1, 7)).collect()}
    assert got == {(1, 0): (2, 0), (1, 1): (1, 0), (1, 5): (1, 1), (7, 0): (2, 0), (7, 1): (1, 0), (7, 5): (1, 0)}


def test_sales_fall_under_the_segment_valid_when_bought(spark):
    flags = "likes_sports boolean, likes_concerts boolean, likes_theatre boolean, likes_broadway boolean, " \
            "likes_musicals boolean"
    later = AT + dt.timedelta(days=10)
    history = spark.createDataFrame([
        (1, "NY", AT, later, True, None, None, None, None), (1, "NY", later, None, None, True, None, None, None),
        (2, None, AT, None, None, None, None, None, None)],
        f"user_id long, state string, valid_from timestamp_ntz, valid_to timestamp_ntz, {flags}")
    one = Decimal("1.00")
    fact = spark.createDataFrame(
        [(1, AT, one, one), (1, later, one, None), (2, later, one, one), (1, AT - dt.timedelta(days=1), one, one),
         (3, AT, one, one), (None, AT, one, one), (1, None, None, None)],
        "buyer_id long, sale_at timestamp_ntz, price_paid decimal(8,2), net_revenue decimal(9,2)")
    got = {tuple(r) for r in sales_by_segment_at_purchase(fact, history).collect()}
    assert got == {("Sports", "NY", 1, one, one, 1), ("Concerts", "NY", 1, one, None, 0),
                   ("General", None, 1, one, one, 0), (None, None, 4, 3 * one, 3 * one, 0)}


def test_month_repair_restores_the_full_fact_once(spark, sf0001):
    job = runs._job(spark, sf0001, "repair-test")
    full = job.warehouse.replace(job.fact_source(), "all", "test")
    # One month lacks rows, one is gone, and rows without a time are gone.
    job.fact_table().replace(full.where("(sale_at < timestamp_ntz'2025-03-20' OR sale_at >= timestamp_ntz'2025-05-01')"))
    report = {str(r["month"]): r for r in job.repair_fact_months(full).collect()}
    stale = {month for month, r in report.items() if r["rewritten"]}
    assert {"2025-03-01", "2025-04-01"} <= stale <= {"2025-03-01", "2025-04-01", "None"}
    assert Counter(map(tuple, job.fact_table().read().collect())) == Counter(map(tuple, full.collect()))
    assert not any(r["rewritten"] for r in job.repair_fact_months(full).collect())
