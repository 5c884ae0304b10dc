"""Personalised event recommendations from purchases and user segments.

A user's taste is a share of tickets for each category group. It is learned from
the user's own purchases and, where those are few, from the purchases of all
users with the same buyer, seller and interest segments. Upcoming events are
ranked within their group by tickets sold so far; a user's score for an event is
the taste for its group times the event's share of the group's best seller.

No user is compared with every event. For each group a user meets only the
first events of its ranking: ``k`` more than the user has already bought there,
which always leaves ``k`` new ones if there are as many.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_literal

SEGMENTS = ["buyer_segment", "seller_segment", "interest_segment"]
_GROUP = "coalesce(max(category_group), 'Other')"


def purchases(enriched: DataFrame) -> DataFrame:
    """(user_id, event_id, category_group, tickets) for every known buyer and event."""
    return (enriched.where(F.col("buyer_id").isNotNull() & F.col("event_id").isNotNull())
            .groupBy(F.col("buyer_id").alias("user_id"), "event_id")
            .agg(F.expr(_GROUP).alias("category_group"),
                 F.sum(F.greatest(F.coalesce(F.col("quantity_sold"), F.lit(1)), F.lit(0)).cast("double"))
                 .alias("tickets")))


def upcoming_events(showings: DataFrame, enriched: DataFrame, now: datetime) -> DataFrame:
    """Events that start at ``now`` or later, ranked within their group by tickets sold.

    An event that has sold nothing yet comes last in its group.
    """
    ahead = (showings.where((F.col("event_start_at") >= ts_literal(now)) & F.col("event_id").isNotNull())
             .groupBy("event_id").agg(F.expr(_GROUP).alias("category_group")))
    sold = enriched.groupBy("event_id").agg(
        F.sum(F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("double")).alias("sold"))
    events = ahead.join(sold, "event_id", "left").fillna(0.0, ["sold"])
    group = Window.partitionBy("category_group")
    return (events.withColumn("place", F.row_number().over(group.orderBy(F.desc("sold"), "event_id")))
            .withColumn("appeal", (F.col("sold") + 1) / (F.max("sold").over(group) + 1)))


def tastes(users: DataFrame, bought: DataFrame, groups: DataFrame, weight: float) -> DataFrame:
    """(user_id, category_group, taste) for every user and each of the few groups.

    ``weight`` is how many tickets the purchases of like users count for.
    """
    known = bought.join(users, "user_id").groupBy("user_id", *SEGMENTS, "category_group").agg(
        F.sum("tickets").alias("own")).persist()
    alike = known.groupBy(*SEGMENTS, "category_group").agg(F.sum("own").alias("like"))
    total = alike.groupBy(*SEGMENTS).agg(F.sum("like").alias("like_total"))
    own_total = known.groupBy("user_id").agg(F.sum("own").alias("own_total"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return (users.join(own_total, "user_id", "left").join(total, SEGMENTS, "left")
            .withColumn("category_group", F.explode(F.array(*[F.lit(r[0]) for r in groups.collect()])))
            .join(alike, [*SEGMENTS, "category_group"], "left")
            .join(known.select("user_id", "category_group", "own"), ["user_id", "category_group"], "left")
            .select("user_id", *SEGMENTS, "category_group",
                    ((zero("own") + weight * (zero("like") + 1) / (zero("like_total") + 1))
                     / (zero("own_total") + weight)).alias("taste")))


def event_recommendations(enriched: DataFrame, showings: DataFrame, segments: DataFrame, now: datetime, k: int = 10,
                          weight: float = 5.0) -> DataFrame:
    """``k`` upcoming events for each user, or as many as the user hasn't bought.

    ``showings`` has the ``event_id``, ``category_group`` and ``event_start_at`` of all events, with
    or without sales. ``segments`` has a row for each user with the three segments; of rows that
    repeat a user one is used. Returns user_id, event_id, rank, score and the
    segments. There are no rows if no event lies ahead.
    """
    users = (segments.where("user_id is not null").groupBy("user_id")
             .agg(F.min(F.struct(*[F.coalesce(F.col(s), F.lit("Unknown")).alias(s) for s in SEGMENTS])).alias("s"))
             .select("user_id", "s.*"))
    bought = purchases(enriched).persist()
    events = upcoming_events(showings, enriched, now).persist()
    groups = events.select("category_group").distinct()  # the few groups of the category table
    if events.isEmpty():
        return users.where("false").select("user_id", F.lit(0).cast("long").alias("event_id"), F.lit(0).alias("rank"),
                                           F.lit(0.0).alias("score"), *SEGMENTS)
    had = (bought.select("user_id", "event_id").join(events.select("event_id", "category_group"), "event_id")
           .groupBy("user_id", "category_group").agg(F.count(F.lit(1)).alias("had")))
    met = (tastes(users, bought, groups, weight).join(had, ["user_id", "category_group"], "left")
           .withColumn("place", F.explode(F.sequence(F.lit(1), (F.coalesce("had", F.lit(0)) + k).cast("int"))))
           .join(events, ["category_group", "place"])
           .join(bought.select("user_id", "event_id"), ["user_id", "event_id"], "left_anti")
           .withColumn("score", F.col("taste") * F.col("appeal")))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "event_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "event_id", "rank", "score", *SEGMENTS))
