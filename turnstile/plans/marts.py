"""Marts: the sales fact, the user dimension, revenue marts and user segments.

All marts are plain ``GROUP BY`` aggregations; NULL keys form groups and sums
and averages skip NULLs. Spark aggregates partially before each shuffle, so a
hot event or seller is pre-combined on the map side. Distinct sales are the
sales counted less their repetitions, so that holds for them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import (
    buyer_segment,
    interest_segment,
    repeated_values,
    safe_divide,
    seller_segment,
    surrogate_key,
)
from turnstile.sources.schemas import DIM_USERS_CONTRACT, FCT_SALES_CONTRACT

FCT_SALES_COLUMNS = [f.name for f in FCT_SALES_CONTRACT.fields]
DIM_USERS_COLUMNS = [f.name for f in DIM_USERS_CONTRACT.fields]


def fct_sales(enriched: DataFrame) -> DataFrame:
    """The sales fact: a surrogate key over ``sale_id`` plus 24 enriched columns.

    Repeated sale ids get equal keys; the uniqueness check reports them.
    """
    return enriched.select(surrogate_key("sale_id").alias("fct_sale_sk"),
                           *FCT_SALES_COLUMNS[1:])


def dim_users(user_stats: DataFrame) -> DataFrame:
    """The user dimension: every user-stats column except ``username`` and ``state``."""
    return user_stats.select(*DIM_USERS_COLUMNS)


def mart_user_segments(user_stats: DataFrame) -> DataFrame:
    """Per user: activity totals and the buyer, seller and interest labels."""
    return user_stats.select(
        "user_id", "username", "city", "state", "total_purchases", "total_spent",
        "avg_order_value", "total_sales", "total_earned", "total_listings",
        buyer_segment("total_spent").alias("buyer_segment"),
        seller_segment("total_listings").alias("seller_segment"),
        interest_segment().alias("interest_segment"))


def with_repeats(sales: DataFrame, keys: list[str]) -> DataFrame:
    """``sales`` and, for each group of ``keys``, a row with its number of repeated sale ids.

    ``distinct_sales`` over the result is exact. Few ids occur twice, so only ids are shuffled
    to find those; a plain distinct count shuffles every sale with its group and its sums.
    """
    repeats = (sales.select(*keys, "sale_id").join(repeated_values(sales, "sale_id"), "sale_id", "left_semi")
               .groupBy(*keys, "sale_id").agg((F.count(F.lit(1)) - 1).alias("_repeats"))
               .groupBy(*keys).agg(F.sum("_repeats").alias("_repeats")))
    return sales.unionByName(repeats, allowMissingColumns=True)


def distinct_sales():
    """Number of distinct sale ids in a group of ``with_repeats``."""
    return F.count("sale_id") - F.coalesce(F.sum("_repeats"), F.lit(0))


CATEGORY_KEYS = ["sale_year", "sale_week", "category_group", "category_name"]


def mart_sales_by_category(fact: DataFrame) -> DataFrame:
    """Weekly revenue per category from the sales fact."""
    return with_repeats(fact, CATEGORY_KEYS).groupBy(*CATEGORY_KEYS).agg(
        distinct_sales().alias("total_sales"),
        F.sum("quantity_sold").alias("total_tickets_sold"),
        F.sum("price_paid").alias("gross_revenue"),
        F.sum("commission").alias("total_commission"),
        F.sum("net_revenue").alias("net_revenue"),
        F.avg("price_paid").alias("avg_sale_value"))


EVENT_KEYS = ["event_id", "event_name", "category_name", "category_group",
              "venue_name", "venue_city", "sale_year"]


def _ratio_as_double(numerator: str, denominator: str):
    return safe_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def mart_top_events(enriched: DataFrame) -> DataFrame:
    """Revenue per event and sale year with its category and venue; unranked."""
    agg = with_repeats(enriched, EVENT_KEYS).groupBy(*EVENT_KEYS).agg(
        distinct_sales().alias("total_sales"),
        F.sum("quantity_sold").alias("total_tickets_sold"),
        F.sum("price_paid").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.avg("price_paid").alias("avg_sale_price"))
    return agg.withColumn("revenue_per_ticket",
                          _ratio_as_double("net_revenue", "total_tickets_sold"))


# Size of the distinct-count sketches: 2^14 buckets, about 0.8% standard error.
# Small groups stay in the sketch's sparse list form, which is near exact.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_top_events(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The event mart with an HLL-sketch estimate of distinct sales.

    One aggregation with no distinct step: every aggregate, the sketch
    included, combines on the map side, which matters when a few events hold
    a large share of all sales. Sketches of small groups stay small.
    """
    return enriched.groupBy(*EVENT_KEYS).agg(
        approx_distinct("sale_id", lg_k).alias("total_sales"),
        F.sum("quantity_sold").alias("total_tickets_sold"),
        F.sum("price_paid").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"))


VENUE_KEYS = ["venue_id", "venue_name", "venue_city", "venue_state", "venue_seats"]


def _venue_measures(distinct_events, distinct_sales, seats="venue_seats"):
    return [
        distinct_events.alias("total_events"),
        distinct_sales.alias("total_sales"),
        F.sum("quantity_sold").alias("total_tickets_sold"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.avg("net_revenue").alias("avg_sale_revenue"),
        F.sum(seats).alias("_seat_sum"),
    ]


def _finish_venue(agg: DataFrame, integer_division: bool) -> DataFrame:
    if integer_division:
        quotient = F.expr("total_tickets_sold div _seat_sum").cast("double")
        fill = F.when(F.col("_seat_sum") == 0, F.lit(0.0)).otherwise(quotient)
    else:
        fill = _ratio_as_double("total_tickets_sold", "_seat_sum")
    return agg.withColumn("avg_seat_fill_rate", fill).drop("_seat_sum")


def mart_venue_performance(enriched: DataFrame, integer_division: bool = False) -> DataFrame:
    """Per venue with sales: events, sales, tickets, net revenue and seat fill rate.

    The fill rate divides tickets by the venue's seats summed once per sale
    row. It is fractional; ``integer_division=True`` truncates it instead.
    """
    placed = enriched.where(F.col("venue_id").isNotNull())
    # The rows that hold a venue's repeats are no sales.
    seats = F.when(F.col("_repeats").isNull(), F.col("venue_seats"))
    agg = with_repeats(placed, VENUE_KEYS).groupBy(*VENUE_KEYS).agg(
        *_venue_measures(F.count_distinct("event_id"), distinct_sales(), seats))
    return _finish_venue(agg, integer_division)


def approx_venue_performance(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The venue mart with HLL-sketch estimates of distinct events and sales.

    Avoids the row expansion and (group, id) shuffles that two exact distinct
    counts need.
    """
    agg = enriched.where(F.col("venue_id").isNotNull()).groupBy(*VENUE_KEYS).agg(
        *_venue_measures(approx_distinct("event_id", lg_k), approx_distinct("sale_id", lg_k)))
    return _finish_venue(agg, False)


RANK_BUCKETS = 256


def top_events_ranked(top_events: DataFrame, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Event-year rows ranked by gross revenue within each sale year.

    rank = 1 + rows of the same year (NULL year is one year) with strictly
    greater revenue; ties share a rank, the next rank skips, and NULL revenue
    ranks after all others. No year is sorted in one task: each year's
    revenues are cut into value buckets at approximate percentiles, rows are
    counted per bucket (a small years x buckets table whose running sums give
    the rows above each bucket), and only the distinct values inside one
    bucket are ordered. Equal values always share a bucket, so ranks are exact
    whatever the bucket sizes.
    """
    year, gross = "sale_year", "gross_revenue"
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = (top_events.where(F.col(gross).isNotNull()).groupBy(year)
              .agg(F.percentile_approx(F.col(gross).cast("double"), fractions).alias("_bounds")))
    counted = top_events.groupBy(year, gross).agg(F.count(F.lit(1)).alias("_n"))
    values = (counted.join(bounds.withColumnRenamed(year, "_by"),
                           counted[year].eqNullSafe(F.col("_by")), "left").drop("_by"))
    # Bucket 0 holds the largest values; NULL revenue gets a bucket after all others.
    above = F.size(F.filter(F.coalesce(F.col("_bounds"), F.array().cast("array<double>")),
                            lambda bnd: bnd >= F.col(gross).cast("double")))
    values = values.withColumn(
        "_bucket", F.when(F.col(gross).isNull(), F.lit(buckets)).otherwise(above)).drop("_bounds")
    per_bucket = values.groupBy(year, "_bucket").agg(F.sum("_n").alias("_bucket_rows"))
    w_buckets = (Window.partitionBy(year).orderBy("_bucket")
                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.withColumn(
        "_rows_above", F.coalesce(F.sum("_bucket_rows").over(w_buckets), F.lit(0))).drop("_bucket_rows")
    w_values = (Window.partitionBy(year, "_bucket").orderBy(F.col(gross).desc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1))
    greater = values.withColumn("_greater", F.coalesce(F.sum("_n").over(w_values), F.lit(0)))
    off = offsets.withColumnRenamed(year, "_oy").withColumnRenamed("_bucket", "_ob")
    ranked_values = (greater.join(off, greater[year].eqNullSafe(F.col("_oy"))
                                  & (greater["_bucket"] == F.col("_ob")))
                     .select(year, gross, (1 + F.col("_rows_above") + F.col("_greater"))
                             .cast("int").alias("revenue_rank")))
    rv = ranked_values.alias("rv")
    t = top_events.alias("t")
    joined = t.join(rv, F.col(f"t.{year}").eqNullSafe(F.col(f"rv.{year}"))
                    & F.col(f"t.{gross}").eqNullSafe(F.col(f"rv.{gross}")))
    return joined.select("t.*", "rv.revenue_rank")


def sales_by_buyer_segment(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Sales and revenue per buyer segment and category group.

    Fact rows are first combined per (buyer, category group, sale id), which
    collapses repeated rows before the join; segments are reduced to
    (user_id, buyer_segment). A repeated user still multiplies the sale, and a
    buyer with no segment row lands in the NULL segment.
    """
    per_sale = fact.groupBy("buyer_id", "category_group", "sale_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("price_paid").alias("_gross"),
        F.sum("net_revenue").alias("_net"))
    seg = segments.select(F.col("user_id").alias("_user"), "buyer_segment")
    # NULL buyers match no user; they skip the join instead of all landing in
    # one shuffle partition of it.
    known = (per_sale.where(F.col("buyer_id").isNotNull())
             .join(seg, F.col("buyer_id") == F.col("_user"), "left").drop("_user"))
    unknown = (per_sale.where(F.col("buyer_id").isNull())
               .withColumn("buyer_segment", F.lit(None).cast("string")))
    joined = known.unionByName(unknown)
    return joined.groupBy("buyer_segment", "category_group").agg(
        F.sum("_rows").cast("long").alias("sale_rows"),
        F.count_distinct("sale_id").alias("total_sales"),
        F.sum("_gross").cast("decimal(18,2)").alias("gross_revenue"),
        F.sum("_net").cast("decimal(19,2)").alias("net_revenue"))


def sales_by_segment_at_purchase(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per interest segment and state that buyers had when they bought.

    ``history`` is the type-2 user history. ``moved_rows`` counts the sales that the
    user's present version would file elsewhere. Sales without a version valid at
    their time fall under NULL segment and state.
    """
    versions = history.select("user_id", "valid_from", "valid_to", "state", interest_segment().alias("segment"))
    now = versions.where("valid_to IS NULL").select("user_id", F.col("state").alias("_state"),
                                                    F.col("segment").alias("_segment"))
    versions = (versions.join(now, "user_id", "left")
                .withColumn("moved", ~(F.col("state").eqNullSafe(F.col("_state"))
                                       & F.col("segment").eqNullSafe(F.col("_segment")))))
    sales = fact.select("buyer_id", "sale_at", "price_paid", "net_revenue")
    placeable = F.col("buyer_id").isNotNull() & F.col("sale_at").isNotNull()
    valid = ((F.col("buyer_id") == F.col("user_id")) & (F.col("valid_from") <= F.col("sale_at"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("sale_at"))))
    # Sales that can match no version skip the join, so they never share one task there.
    placed = (sales.where(placeable).join(versions, valid, "left")
              .unionByName(sales.where(~placeable), allowMissingColumns=True))
    return placed.groupBy(F.col("segment").alias("interest_segment"), "state").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("price_paid").cast("decimal(18,2)").alias("gross_revenue"),
        F.sum("net_revenue").cast("decimal(19,2)").alias("net_revenue"),
        F.count_if("moved").alias("moved_rows"))


def mart_revenue_reconciliation(category_mart: DataFrame, event_mart: DataFrame) -> DataFrame:
    """Gross revenue per sale year in the category mart against the event mart.

    The category mart reads the stored (incremental) fact, the event mart the
    enriched sales; sales the incremental cutoff missed show as a positive
    difference. A year missing on one side counts 0 there.
    """
    a = category_mart.groupBy("sale_year").agg(F.sum("gross_revenue").alias("category_gross"))
    b = event_mart.groupBy("sale_year").agg(F.sum("gross_revenue").alias("event_gross"))
    j = a.join(b, a["sale_year"].eqNullSafe(b["sale_year"]), "full")
    zero = F.lit(0).cast("decimal(28,2)")
    cat = F.coalesce(F.col("category_gross"), zero).cast("decimal(28,2)")
    ev = F.coalesce(F.col("event_gross"), zero).cast("decimal(28,2)")
    return j.select(F.coalesce(a["sale_year"], b["sale_year"]).alias("sale_year"),
                    cat.alias("category_gross"), ev.alias("event_gross"),
                    (ev - cat).alias("difference"))


def venue_event_fill(enriched: DataFrame) -> DataFrame:
    """Seat fill per event, summarised per venue.

    Tickets are summed per (venue, event) first, so each event's fill is its
    tickets over the venue's seats: the per-event ratio that a sales-weighted
    fill rate does not give. Venues with 0 or NULL seats get NULL fill rates.
    Two aggregations, both combined on the map side before their shuffles.
    """
    per_event = (enriched.where(F.col("venue_id").isNotNull() & F.col("event_id").isNotNull())
                 .groupBy(*VENUE_KEYS, "event_id")
                 .agg(F.sum("quantity_sold").alias("_tickets")))
    seats = F.col("venue_seats")
    fill = F.when(seats > 0, F.col("_tickets").cast("double") / seats.cast("double"))
    return (per_event.withColumn("_fill", fill)
            .groupBy(*VENUE_KEYS)
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.avg("_fill").alias("avg_event_fill_rate"),
                 F.max("_fill").alias("max_event_fill_rate"),
                 F.count_if(F.col("_fill") >= 1).cast("long").alias("sold_out_events")))
