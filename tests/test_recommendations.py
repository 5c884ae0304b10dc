"""Checks of the event recommendations."""

from datetime import datetime

from pyspark.sql import functions as F

from turnstile import runs
from turnstile.plans.recommendations import event_recommendations

NOW = datetime(2026, 7, 1)
SALES = "buyer_id bigint, event_id bigint, quantity_sold smallint, category_group string, event_start_at timestamp_ntz"
USERS = "user_id bigint, buyer_segment string, seller_segment string, interest_segment string"


def _recommended(spark, sales, users, **options):
    """Rows made up for the test."""
    sold = spark.createDataFrame(sales, SALES)
    found = event_recommendations(sold, sold, spark.createDataFrame(users, USERS), NOW, **options)
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["user_id"], r["rank"])):
        out.setdefault(r["user_id"], []).append(r["event_id"])
    return out


def _sales():
    ahead, past = datetime(2026, 8, 1), datetime(2026, 6, 1)
    rows = [(100 + e, e, 40 - e, "Shows" if e <= 12 else "Sports", ahead) for e in range(1, 25)]
    return rows + [(1, 99, 50, "Shows", past)]


def test_each_user_gets_all_it_can(spark, odd_dir):
    recs = runs.event_recommendations(spark, odd_dir)
    enriched = runs.int_sales_enriched(spark, odd_dir).where("event_start_at >= timestamp_ntz'2026-07-01 06:00:00'")
    ahead = (runs.stg_events(spark, odd_dir).where("start_at >= timestamp_ntz'2026-07-01 06:00:00' and event_id is not null")
             .select("event_id").distinct())
    had = (enriched.where("buyer_id is not null").select(F.col("buyer_id").alias("user_id"), "event_id").distinct()
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("had")))
    users = runs.mart_user_segments(spark, odd_dir).where("user_id is not null").select("user_id").distinct()
    per_user = recs.groupBy("user_id").agg(F.count_distinct("event_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    wrong = (users.join(had, "user_id", "left").join(per_user, "user_id", "left")
             .withColumn("want", F.least(F.lit(10), F.lit(ahead.count()) - F.coalesce("had", F.lit(0))))
             .where("coalesce(n, 0) <> want or coalesce(rows, 0) <> want"))
    assert wrong.count() == 0
    assert recs.join(ahead, "event_id", "left_anti").count() == 0


def test_a_buyer_of_the_most_popular_events_still_gets_ten(spark):
    sales = _sales() + [(1, e, 1, "Shows" if e <= 12 else "Sports", datetime(2026, 8, 1)) for e in (*range(1, 9), *range(13, 16))]
    found = _recommended(spark, sales, [(1, "VIP", "Buyer Only", "Shows")] * 2 + [(5_000_000_000, "New", "Buyer Only", "Shows")])
    assert len(found[1]) == len(set(found[1])) == 10
    assert not set(found[1]) & {*range(1, 9), *range(13, 16), 99}
    assert len(found[5_000_000_000]) == 10


def test_every_segment_counts(spark):
    """Users without purchases follow those who share all three segments."""
    fans = [(1, "VIP", "Power", "Shows"), (2, "New", "Power", "Shows"), (3, "VIP", "Casual", "Shows"), (4, "VIP", "Power", "Sports")]
    past = datetime(2026, 6, 1)
    sales = _sales() + [(1, 99, 30, "Shows", past)] + [(u, 98, 30, "Sports", past) for u in (2, 3, 4)]
    found = _recommended(spark, sales, fans + [(10 + u, *segments) for u, *segments in fans], k=3)
    assert found[11] == [1, 2, 3]
    assert found[12] == found[13] == found[14] == [13, 14, 15]
