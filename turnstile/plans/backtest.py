"""Testing recommendations on the past: would those made at a given time have been bought?"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_literal


def bought_before_and_after(sales: DataFrame, now: datetime) -> DataFrame:
    """(user_id, event_id, before, after): which known buyers bought which events, and on which side of ``now``."""
    return (sales.where("buyer_id is not null and event_id is not null and sale_at is not null")
            .groupBy(F.col("buyer_id").alias("user_id"), "event_id")
            .agg(F.bool_or(F.col("sale_at") < ts_literal(now)).alias("before"),
                 F.bool_or(F.col("sale_at") >= ts_literal(now)).alias("after")))


def popularity_hits(bought: DataFrame, candidates: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Users with a target among the ``k`` most bought candidates that they hadn't bought.

    No list is made for any user: a target is on the user's list if at most ``k``
    places remain up to it once the events that the user had are taken out.
    """
    had = bought.where("before").join(candidates, "event_id", "left_semi")
    most = had.groupBy("user_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    buyers = had.groupBy("event_id").agg(F.count(F.lit(1)).alias("buyers"))
    order = [F.desc(F.coalesce(F.col("buyers"), F.lit(0))), F.col("event_id")]
    # Lists never reach further than this, so only so many events are put in one order.
    places = (candidates.join(buyers, "event_id", "left").orderBy(*order).limit(k + most)
              .select("event_id", F.row_number().over(Window.orderBy(*order)).alias("place")))
    met = (had.select("user_id", "event_id", F.lit(1).alias("had"))
           .unionByName(targets.select("user_id", "event_id", F.lit(0).alias("had"))).join(places, "event_id"))
    passed = F.sum("had").over(Window.partitionBy("user_id").orderBy("place"))
    return met.withColumn("rank", F.col("place") - passed).where(f"had = 0 and rank <= {k}").select("user_id").distinct()


def recommendation_backtest(bought: DataFrame, users: DataFrame, showings: DataFrame, recommended: DataFrame,
                            now: datetime, k: int = 10) -> DataFrame:
    """Per interest segment: tested users, and those whom popularity and the recommender served well.

    ``bought`` comes from ``bought_before_and_after``; ``recommended`` has ``user_id`` and
    ``event_id`` and must know nothing from ``now`` on. Tested are users who had bought
    something before and later bought an event, still ahead at ``now``, that was new to them.
    """
    candidates = showings.where(F.col("start_at") >= ts_literal(now)).select("event_id").distinct()
    known = bought.where("before").select("user_id").distinct()
    targets = (bought.where("after and not before").join(candidates, "event_id", "left_semi")
               .join(known, "user_id", "left_semi").select("user_id", "event_id"))
    hits = {"popularity_hits": popularity_hits(bought, candidates, targets, k),
            "recommender_hits": targets.join(recommended, ["user_id", "event_id"], "left_semi").select("user_id").distinct()}
    tested = users.select("user_id", "interest_segment").distinct().join(targets, "user_id", "left_semi")
    for name, found in hits.items():
        tested = tested.join(found.withColumn(name, F.lit(1)), "user_id", "left")
    return tested.groupBy("interest_segment").agg(
        F.count(F.lit(1)).alias("users"), *[F.count(name).alias(name) for name in hits])
