"""Trends over time for the dashboard: weekly revenue and moves between buyer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import buyer_segment, safe_divide

BUYER_SEGMENTS = ["VIP", "Regular", "Occasional", "Inactive"]


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue per calendar week and category group, for weeks and groups with sales."""
    return (fact.where("sale_year is not null").groupBy("sale_year", "sale_week", "category_group")
            .agg(F.coalesce(F.sum("price_paid"), F.lit(0).cast("decimal(18,2)")).alias("gross_revenue")))


def revenue_trends(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each week's revenue beside the same week a year earlier, with running totals for the year.

    ``weekly`` is the small result of ``weekly_revenue``, ``calendar`` the staged dates.
    Every group has a row for each week between the first and the last with a sale, so
    a week without sales shows as 0 and not as a gap.
    """
    groups = [r[0] for r in weekly.select("category_group").distinct().collect()]  # those of the category table
    if not groups:
        return weekly.select("*", F.col("gross_revenue").alias("last_year_revenue"),
                             F.col("gross_revenue").cast("decimal(28,2)").alias("year_to_date"),
                             F.lit(0.0).alias("growth"))
    week = F.col("sale_year") * F.lit(100) + F.col("sale_week")
    first, last = weekly.agg(F.min(week), F.max(week)).first()
    weeks = (calendar.select(F.col("year").alias("sale_year"), F.col("week").alias("sale_week")).distinct()
             .where(week.between(first, last)))
    # A NULL group is one of the groups, so rows are added up and not joined.
    empty = weeks.select("*", F.explode(F.array(*[F.lit(g).cast("string") for g in groups])).alias("category_group"),
                         F.lit(0).cast("decimal(8,2)").alias("gross_revenue"))
    filled = (empty.unionByName(weekly).groupBy("sale_year", "sale_week", "category_group")
              .agg(F.sum("gross_revenue").cast("decimal(18,2)").alias("gross_revenue")))
    same_week = Window.partitionBy("category_group", "sale_week").orderBy("sale_year")
    so_far = Window.partitionBy("category_group", "sale_year").orderBy("sale_week")
    before = F.when(F.lag("sale_year").over(same_week) == F.col("sale_year") - 1, F.lag("gross_revenue").over(same_week))
    return (filled.withColumn("last_year_revenue", before)
            .withColumn("year_to_date", F.sum("gross_revenue").over(so_far))
            .withColumn("growth", safe_divide((F.col("gross_revenue") - F.col("last_year_revenue")).cast("double"),
                                              F.col("last_year_revenue").cast("double"))))


def segment_moves(users: DataFrame, enriched: DataFrame) -> DataFrame:
    """How many users a month's purchases took from one buyer segment to another.

    Only months in which a user bought something can move the user, so the work grows
    with purchases and not with users times months.
    """
    spent = (enriched.where("buyer_id is not null and sale_at is not null")
             .groupBy(F.col("buyer_id").alias("user_id"), F.trunc("sale_at", "month").alias("month"))
             .agg(F.coalesce(F.sum("price_paid"), F.lit(0)).alias("spent"))
             .join(users.select("user_id"), "user_id", "left_semi"))
    months = Window.partitionBy("user_id").orderBy("month")
    total = F.sum("spent").over(months)
    return (spent.select("month", buyer_segment(total - F.col("spent")).alias("segment_before"),
                         buyer_segment(total).alias("segment_after"))
            .where("segment_before <> segment_after")
            .groupBy("month", "segment_before", "segment_after").agg(F.count(F.lit(1)).alias("users")))


def buyer_segment_movement(users: DataFrame, enriched: DataFrame, moves: DataFrame) -> DataFrame:
    """Users per month by their buyer segments at its start and at its end.

    ``moves`` is the small result of ``segment_moves``. Those who stay follow from it: all
    users start inactive, and who is in a segment and doesn't leave it stays.
    """
    month = F.trunc("sale_at", "month")
    spans = enriched.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first is not null")
    everyone = users.where("user_id is not null").agg(F.count_distinct("user_id")).first()[0]
    changes = (moves.select("month", F.col("segment_before").alias("segment"), (-F.col("users")).alias("left"), F.lit(0).alias("came"))
               .unionByName(moves.select("month", F.col("segment_after").alias("segment"), F.lit(0).alias("left"), F.col("users").alias("came")))
               .groupBy("month", "segment").agg(F.sum("left").alias("left"), F.sum("came").alias("came")))
    before = Window.partitionBy("segment").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    stays = (spans.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
             .select("month", F.explode(F.array(*map(F.lit, BUYER_SEGMENTS))).alias("segment"))
             .join(changes, ["month", "segment"], "left")
             .withColumn("at_start", F.when(F.col("segment") == "Inactive", everyone).otherwise(0)
                         + zero(F.sum(zero(F.col("left")) + zero(F.col("came"))).over(before)))
             .select("month", F.col("segment").alias("segment_before"), F.col("segment").alias("segment_after"),
                     (F.col("at_start") + zero(F.col("left"))).cast("long").alias("users")))
    return stays.where("users > 0").unionByName(moves)
