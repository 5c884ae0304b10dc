"""Intermediate models: the enriched sale and per-user activity totals.

Join strategy: the fact side (sales) is the only large input, and each join that
isn't a broadcast shuffles it. Showings grow with the data, so they are joined
without the texts of their categories and venues, which follow in joins of their own: some
1.7 million showings fit a broadcast then, a quarter of that with the texts. A bounded row
count proves a side small. Otherwise Spark sort-merges; AQE re-decides from real shuffle
sizes and splits the skewed partitions of hot events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import broadcast_if_small, net_revenue, safe_divide, zero_fill

COMMISSION_RATE_TYPE = T.DecimalType(19, 11)

ENRICHED_COLUMNS = [
    "sale_id", "listing_id", "seller_id", "buyer_id", "quantity_sold", "price_paid",
    "commission", "net_revenue", "commission_rate", "sale_at", "event_id", "event_name",
    "event_start_at", "category_id", "category_name", "category_group", "venue_id",
    "venue_name", "venue_city", "venue_state", "venue_seats", "sale_date", "sale_day",
    "sale_week", "sale_month", "sale_quarter", "sale_year", "is_holiday",
]


def event_details(stg_events: DataFrame, stg_categories: DataFrame,
                  stg_venues: DataFrame) -> DataFrame:
    """Each showing row with its category and venue attributes (left joins).

    Keys come from the dimension side, so an orphan category or venue id
    becomes NULL, as in the enriched sale.
    """
    e = stg_events.alias("e")
    c = stg_categories.alias("c")
    v = stg_venues.alias("v")
    return (e.join(c, F.col("e.category_id") == F.col("c.category_id"), "left")
             .join(v, F.col("e.venue_id") == F.col("v.venue_id"), "left")
             .select(
                 F.col("e.event_id").alias("ev_key"),
                 F.col("e.event_id").alias("event_id"),
                 F.col("e.event_name").alias("event_name"),
                 F.col("e.start_at").alias("event_start_at"),
                 F.col("e.category_id").alias("category_id"),
                 F.col("c.category_name").alias("category_name"),
                 F.col("c.category_group").alias("category_group"),
                 F.col("v.venue_id").alias("venue_id"),
                 F.col("v.venue_name").alias("venue_name"),
                 F.col("v.city").alias("venue_city"),
                 F.col("v.state").alias("venue_state"),
                 F.col("v.seats").alias("venue_seats")))


def int_sales_enriched(stg_sales: DataFrame, stg_events: DataFrame,
                       stg_categories: DataFrame, stg_venues: DataFrame,
                       stg_dates: DataFrame) -> DataFrame:
    """Every sale with its event, category, venue and calendar day (28 columns).

    All joins are left outer on one key, so every sale row survives; a repeated
    showing id multiplies its sales (the uniqueness check reports it rather than
    a silent de-duplication). ``net_revenue`` is price minus commission and
    ``commission_rate`` their safe ratio.
    """
    s = stg_sales.alias("s")
    d = broadcast_if_small(stg_dates).alias("d")
    e = broadcast_if_small(stg_events.select("event_id", "event_name", "start_at", "category_id", "venue_id")).alias("e")
    c = broadcast_if_small(stg_categories.select("category_id", "category_name", "category_group")).alias("c")
    v = broadcast_if_small(stg_venues).alias("v")
    joined = (s.join(d, F.col("s.date_id") == F.col("d.date_id"), "left")
               .join(e, F.col("s.event_id") == F.col("e.event_id"), "left")
               .join(c, F.col("e.category_id") == F.col("c.category_id"), "left")
               .join(v, F.col("e.venue_id") == F.col("v.venue_id"), "left"))
    return joined.select(
        F.col("s.sale_id"), F.col("s.listing_id"), F.col("s.seller_id"), F.col("s.buyer_id"),
        F.col("s.quantity_sold"), F.col("s.price_paid"), F.col("s.commission"),
        net_revenue("s.price_paid", "s.commission").alias("net_revenue"),
        safe_divide("s.commission", "s.price_paid", COMMISSION_RATE_TYPE).alias("commission_rate"),
        F.col("s.sale_at"),
        F.col("e.event_id"), F.col("e.event_name"), F.col("e.start_at").alias("event_start_at"),
        F.col("e.category_id"), F.col("c.category_name"), F.col("c.category_group"),
        F.col("v.venue_id"), F.col("v.venue_name"), F.col("v.city").alias("venue_city"),
        F.col("v.state").alias("venue_state"), F.col("v.seats").alias("venue_seats"),
        F.col("d.date").alias("sale_date"), F.col("d.day").alias("sale_day"),
        F.col("d.week").alias("sale_week"), F.col("d.month").alias("sale_month"),
        F.col("d.quarter").alias("sale_quarter"), F.col("d.year").alias("sale_year"),
        F.col("d.is_holiday").alias("is_holiday"))


def buyer_rollup(enriched: DataFrame) -> DataFrame:
    """Purchase totals per buyer; NULL buyers form one group."""
    return enriched.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("price_paid").alias("total_spent"),
        F.avg("price_paid").alias("avg_order_value"),
        F.min("sale_at").alias("first_purchase_at"),
        F.max("sale_at").alias("last_purchase_at"))


def seller_rollup(enriched: DataFrame) -> DataFrame:
    """Sales totals per seller; NULL sellers form one group."""
    return enriched.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("net_revenue").alias("total_earned"),
        F.avg("net_revenue").alias("avg_sale_value"))


def listing_rollup(stg_listings: DataFrame) -> DataFrame:
    """Listing totals per seller: count, listed value and unweighted ticket price."""
    return stg_listings.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.sum("total_price").alias("total_listed_value"),
        F.avg("price_per_ticket").alias("avg_ticket_price"))


USER_STATS_FILLED = ["total_purchases", "total_spent", "avg_order_value", "total_sales",
                     "total_earned", "total_listings", "total_listed_value", "avg_ticket_price"]


def int_user_stats(stg_users: DataFrame, enriched: DataFrame,
                   stg_listings: DataFrame) -> DataFrame:
    """One row per user row with purchase, sales and listing totals.

    The three rollups are aggregated before joining, so each join is one row
    per user on the right and cannot fan out. Users with no activity get zeros;
    their purchase times stay NULL. Activity of ids unknown to the user source
    is dropped by the left joins.
    """
    u = stg_users.alias("u")
    b = buyer_rollup(enriched).alias("b")
    s = seller_rollup(enriched).alias("s")
    lst = listing_rollup(stg_listings).alias("l")
    joined = (u.join(b, F.col("u.user_id") == F.col("b.buyer_id"), "left")
               .join(s, F.col("u.user_id") == F.col("s.seller_id"), "left")
               .join(lst, F.col("u.user_id") == F.col("l.seller_id"), "left"))
    out = joined.select(
        "u.user_id", "u.username", "u.first_name", "u.last_name", "u.city", "u.state",
        "u.likes_sports", "u.likes_concerts", "u.likes_theatre", "u.likes_broadway",
        "u.likes_musicals", "b.total_purchases", "b.total_spent", "b.avg_order_value",
        "b.first_purchase_at", "b.last_purchase_at", "s.total_sales", "s.total_earned",
        "l.total_listings", "l.total_listed_value", "l.avg_ticket_price")
    return zero_fill(out, USER_STATS_FILLED)


def sales_with_venue(enriched: DataFrame) -> DataFrame:
    """Enriched sales whose event has a known venue."""
    return enriched.where(F.col("venue_id").isNotNull())
