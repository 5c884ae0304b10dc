"""The recommendation backtest against lists made one user at a time."""

import collections
from datetime import datetime

from pyspark.sql import functions as F

from turnstile import runs
from turnstile.plans.backtest import bought_before_and_after, recommendation_backtest
from turnstile.plans.models import LazyModels
from turnstile.session import new_work_dir
from turnstile.sources.tables import SourceSet
from turnstile.sources.warehouse import Warehouse

NOW = runs.BACKTEST_TIME


def test_users_and_popularity_match_lists_made_one_by_one(spark, sf0001):
    sales = [(r.buyer_id, r.event_id, r.sale_at < NOW) for r in runs.stg_sales(spark, sf0001).collect()
             if None not in (r.buyer_id, r.event_id, r.sale_at)]
    before, after = ({(u, e) for u, e, early in sales if early == side} for side in (True, False))
    ahead = {r.event_id for r in runs.stg_events(spark, sf0001).collect() if r.start_at and r.start_at >= NOW}
    buyers = collections.Counter(e for _, e in before)
    ranked = sorted(ahead, key=lambda e: (-buyers[e], e))
    known, expect = {u for u, _ in before}, collections.defaultdict(lambda: [0, 0])
    segments = {(r.user_id, r.interest_segment) for r in runs.mart_user_segments(spark, sf0001).collect()}
    for user, segment in segments:
        targets = {e for u, e in after - before if u == user and e in ahead}
        if user in known and targets:
            best = [e for e in ranked if (user, e) not in before][:10]
            expect[segment][0] += 1
            expect[segment][1] += not targets.isdisjoint(best)
    found = runs.recommendation_backtest(spark, sf0001).collect()
    assert {r.interest_segment: [r.users, r.popularity_hits] for r in found} == dict(expect)
    assert all(0 <= r.recommender_hits <= r.users for r in found)


def test_recommendations_know_nothing_of_later_sales_and_listings(spark, sf0001):
    """The same recommendations come from sources that end when they are made."""
    models = LazyModels(SourceSet.from_folder(spark, sf0001))
    folder = new_work_dir(spark, "test-past")
    for name, source, at in (("ticket_sales", "ticket_sales", "saletime"), ("listings", "listings", "listtime")):
        models.sources[source].where(F.col(at) < F.lit(str(NOW)).cast("timestamp_ntz")).write.parquet(f"{folder}/{name}.parquet")
    ended = SourceSet(spark, models.sources.paths | {n: f"{folder}/{n}.parquet" for n in ("ticket_sales", "listings")})
    made = []
    for sources in (models.sources, ended):
        job = runs.WarehouseJob(spark, sources, Warehouse(spark, new_work_dir(spark, "test-recs")))
        known = runs.known_at(LazyModels(sources), NOW)
        made.append(sorted((r.user_id, r.event_id, r.rank) for r in runs._recommended(job, known, NOW)[0].collect()))
    assert made[0] and made[0] == made[1]


def test_events_already_bought_leave_room_on_the_list(spark):
    """Made-up purchases: the second user's target is third by popularity, after two events they had."""
    early, late = datetime(2025, 12, 1), datetime(2026, 2, 1)
    sales = [(u, e, early) for u in (8, 9) for e in (1, 2, 3)] + [(7, 1, early), (7, 2, early), (7, 3, late), (6, 99, early),
                                                                  (6, 3, late), (5, 3, late), (None, 4, early)]
    sales = spark.createDataFrame(sales, "buyer_id bigint, event_id bigint, sale_at timestamp_ntz")
    users = spark.createDataFrame([(u, "Sports" if u == 7 else "Shows") for u in range(5, 10)], "user_id bigint, interest_segment string")
    events = spark.createDataFrame([(e, datetime(2026, 3, 1)) for e in (1, 2, 3, 4)], "event_id bigint, start_at timestamp_ntz")
    chosen = spark.createDataFrame([(6, 3), (7, 4)], "user_id bigint, event_id bigint")
    found = recommendation_backtest(bought_before_and_after(sales, NOW), users, events, chosen, NOW, k=1)
    assert {tuple(r) for r in found.collect()} == {("Sports", 1, 1, 0), ("Shows", 1, 0, 1)}
