"""Joins and aggregations of the models on small hand-made sources."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile.plans import intermediate, marts
from turnstile.plans.staging import STAGING, rename, staged_schema
from turnstile.sources.schemas import SOURCE_SCHEMAS

D = Decimal


def _src(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def _staged(spark, model, rows):
    source, _ = STAGING[model]
    return rename(_src(spark, source, rows), model)


@pytest.fixture
def dims(spark):
    events = _staged(spark, "stg_events", [
        (10, 1, 1, 1001, "Gig", dt.datetime(2026, 1, 1, 19)),
        (20, 2, 1, 1001, "Match", dt.datetime(2026, 1, 2, 19)),
        (20, 2, 1, 1001, "Match", dt.datetime(2026, 1, 2, 19)),  # repeated showing
        (30, 99, 1, 1001, "Nowhere", None),                      # unknown venue
    ])
    cats = _staged(spark, "stg_categories", [(1, "Concerts", "Pop", "pop")])
    venues = _staged(spark, "stg_venues", [(1, "Hall", "Leeds", "WY", 100),
                                           (2, "Field", "York", "NY", 0)])
    dates = _staged(spark, "stg_dates", [(1001, dt.date(2020, 1, 2), "THU", 1, "JAN", "1", 2020, False)])
    return events, cats, venues, dates


def _sales(spark, rows):
    return _staged(spark, "stg_sales", rows)


def test_enriched_keeps_every_sale_and_nulls_unknown_event(spark, dims):
    sales = _sales(spark, [(1, 5, 7, 8, 999, 1001, 2, D("10.00"), D("1.00"), dt.datetime(2020, 1, 2, 10))])
    row = intermediate.int_sales_enriched(sales, *dims).first()
    assert row["sale_id"] == 1
    assert all(row[c] is None for c in ["event_id", "event_name", "category_id", "category_group",
                                        "venue_id", "venue_name", "venue_seats"])
    assert row["sale_date"] == dt.date(2020, 1, 2)


def test_repeated_showing_multiplies_sales(spark, dims):
    sales = _sales(spark, [(2, 5, 7, 8, 20, 1001, 3, D("30.00"), D("3.00"), dt.datetime(2020, 1, 2, 10))])
    enriched = intermediate.int_sales_enriched(sales, *dims)
    assert enriched.count() == 2
    buyers = intermediate.buyer_rollup(enriched).first()
    assert buyers["total_purchases"] == 2
    top = marts.mart_top_events(enriched).first()
    assert top["total_sales"] == 1 and top["gross_revenue"] == D("60.00")


def test_inactive_user_gets_zeros(spark, dims):
    users = _staged(spark, "stg_users", [(50, "u", "F", "L", "C", "S", "e", "p") + (None,) * 10])
    sales = _sales(spark, [(1, 5, 7, 8, 10, 1001, 2, D("10.00"), D("1.00"), dt.datetime(2020, 1, 2))])
    listings = spark.createDataFrame([], staged_schema("stg_listings"))
    enriched = intermediate.int_sales_enriched(sales, *dims)
    row = intermediate.int_user_stats(users, enriched, listings).first()
    for c in intermediate.USER_STATS_FILLED:
        assert row[c] == 0
    assert row["first_purchase_at"] is None and row["last_purchase_at"] is None


def test_fill_rate_zero_null_and_fraction(spark, dims):
    sales = _sales(spark, [
        (1, 5, 7, 8, 10, 1001, 2, D("10.00"), D("1.00"), dt.datetime(2020, 1, 2)),
        (2, 5, 7, 8, 10, 1001, 4, D("10.00"), D("1.00"), dt.datetime(2020, 1, 2)),
        (3, 5, 7, 8, 30, 1001, 4, D("10.00"), D("1.00"), dt.datetime(2020, 1, 2)),
    ])
    enriched = intermediate.int_sales_enriched(sales, *dims)
    rows = {r["venue_id"]: r for r in marts.mart_venue_performance(enriched).collect()}
    assert set(rows) == {1}  # the unknown venue has no row
    assert rows[1]["avg_seat_fill_rate"] == pytest.approx(6 / 200)
    truncated = marts.mart_venue_performance(enriched, integer_division=True).first()
    assert truncated["avg_seat_fill_rate"] == 0.0


def test_zero_seats_fill_rate_is_zero(spark, dims):
    sales = _sales(spark, [(1, 5, 7, 8, 20, 1001, 2, D("10.00"), D("1.00"), dt.datetime(2020, 1, 2))])
    enriched = intermediate.int_sales_enriched(sales, *dims)
    assert marts.mart_venue_performance(enriched).first()["avg_seat_fill_rate"] == 0.0


def test_null_seats_fill_rate_is_null(spark):
    events = _staged(spark, "stg_events", [(10, 1, 1, 1001, "Gig", None)])
    cats = _staged(spark, "stg_categories", [(1, "Concerts", "Pop", "pop")])
    venues = _staged(spark, "stg_venues", [(1, "Hall", "Leeds", "WY", None)])
    dates = _staged(spark, "stg_dates", [])
    sales = _sales(spark, [(1, 5, 7, 8, 10, 1001, 2, D("10.00"), D("1.00"), None)])
    enriched = intermediate.int_sales_enriched(sales, events, cats, venues, dates)
    assert marts.mart_venue_performance(enriched).first()["avg_seat_fill_rate"] is None


def test_staging_rejects_missing_column(spark, tmp_path):
    from turnstile.sources.tables import SourceSchemaError, read_source
    path = str(tmp_path / "categories.parquet")
    spark.createDataFrame([(1, "Sports", "x")], "catid smallint, catgroup string, catname string") \
        .write.parquet(path)
    with pytest.raises(SourceSchemaError):
        read_source(spark, path, "categories")


def test_ranking_ties_share_rank_and_nulls_last(spark):
    rows = [(1, 2026, D("5.00")), (2, 2026, D("5.00")), (3, 2026, D("1.00")), (4, 2026, None),
            (5, None, D("1.00"))]
    df = spark.createDataFrame(rows, "event_id bigint, sale_year smallint, gross_revenue decimal(18,2)")
    got = {r["event_id"]: r["revenue_rank"] for r in marts.top_events_ranked(df).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 1}


def test_ranking_over_few_buckets_matches_brute_force(spark):
    import random
    rng = random.Random(3)
    rows = [(i, rng.choice([2025, 2026, None]),
             None if rng.random() < 0.05 else D(rng.choice([5, 7, 7, 9, 12, 12, 12, 40]) * 100) / 100)
            for i in range(400)]
    df = spark.createDataFrame(rows, "event_id bigint, sale_year smallint, gross_revenue decimal(18,2)")
    got = {r["event_id"]: r["revenue_rank"] for r in marts.top_events_ranked(df, buckets=4).collect()}

    def rank(year, value):
        same = [g for _, y, g in rows if y == year]
        if value is None:
            return 1 + sum(g is not None for g in same)
        return 1 + sum(g is not None and g > value for g in same)

    assert got == {i: rank(y, g) for i, y, g in rows}


def test_exact_sale_counts_shuffle_no_row_for_each_sale_and_group(spark, shuffled_bytes):
    rows = spark.range(20000).selectExpr(
        "nullif(id, 7) sale_id", "2026S sale_year", "cast(id % 3 as smallint) sale_week", "'Shows' category_group",
        "if(id % 5 = 0, null, 'Musical performances') category_name", "2S quantity_sold", "cast(9 as decimal(8,2)) price_paid",
        "cast(1 as decimal(8,2)) commission", "cast(8 as decimal(9,2)) net_revenue")
    rows = rows.unionByName(rows.where("sale_id < 300"))
    mart = marts.mart_sales_by_category(rows)
    plain = rows.groupBy(*marts.CATEGORY_KEYS).agg(F.count_distinct("sale_id").alias("total_sales"))
    assert set(mart.select(*plain.columns).collect()) == set(plain.collect())
    assert shuffled_bytes(mart) < shuffled_bytes(plain) / 2


def test_repeated_sales_add_no_seats_to_the_fill_rate(spark, dims):
    sale = (1, 5, 7, 8, 10, 1001, 3, D("30.00"), D("3.00"), dt.datetime(2020, 1, 2, 10))
    venue = marts.mart_venue_performance(intermediate.int_sales_enriched(_sales(spark, [sale, sale]), *dims)).first()
    assert (venue["total_events"], venue["total_sales"], venue["avg_seat_fill_rate"]) == (1, 1, 6 / 200)


def test_half_a_million_showings_do_not_shuffle_the_sales(spark, dims, shuffled_bytes):
    _, categories, venues, dates = dims
    events = spark.range(500_000).selectExpr("id event_id", "1S venue_id", "1S category_id", "1001 date_id", "'Gig' event_name",
                                             "timestamp_ntz'2026-01-01 19:00:00' start_at")
    sales = _sales(spark, [(i, 5, 7, 8, i * 1000, 1001, 3, D("30.00"), D("3.00"), dt.datetime(2020, 1, 2, 10)) for i in range(9)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enriched = intermediate.int_sales_enriched(sales, events, categories, venues, dates)
        assert shuffled_bytes(enriched) == 0
        assert enriched.where("event_name = 'Gig' and venue_name is not null").count() == 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
