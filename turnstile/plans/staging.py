"""Staging: each raw source under the warehouse's column names.

Staging only renames. There is no cast, trim, filter or deduplication, so each
staged model has one row per source row with values unchanged. The rename lists
are the single definition used both by the DataFrame functions and by the SQL
views registered for ad-hoc users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import written_date
from turnstile.sources.schemas import LIKE_FLAGS, SOURCE_SCHEMAS
from turnstile.sources.tables import SourceSet, register_sql_view

# staged model -> (source, [(source column, staged column), ...])
STAGING: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "stg_sales": ("ticket_sales", [
        ("salesid", "sale_id"), ("listid", "listing_id"), ("sellerid", "seller_id"),
        ("buyerid", "buyer_id"), ("eventid", "event_id"), ("dateid", "date_id"),
        ("qtysold", "quantity_sold"), ("pricepaid", "price_paid"),
        ("commission", "commission"), ("saletime", "sale_at")]),
    "stg_users": ("members", [
        ("userid", "user_id"), ("username", "username"), ("firstname", "first_name"),
        ("lastname", "last_name"), ("city", "city"), ("state", "state"),
        ("email", "email"), ("phone", "phone"),
        *[(f"like{f}", f"likes_{f}") for f in LIKE_FLAGS]]),
    "stg_events": ("showings", [
        ("eventid", "event_id"), ("venueid", "venue_id"), ("catid", "category_id"),
        ("dateid", "date_id"), ("eventname", "event_name"), ("starttime", "start_at")]),
    "stg_venues": ("venues", [
        ("venueid", "venue_id"), ("venuename", "venue_name"), ("venuecity", "city"),
        ("venuestate", "state"), ("venueseats", "seats")]),
    "stg_listings": ("listings", [
        ("listid", "listing_id"), ("sellerid", "seller_id"), ("eventid", "event_id"),
        ("dateid", "date_id"), ("numtickets", "num_tickets"),
        ("priceperticket", "price_per_ticket"), ("totalprice", "total_price"),
        ("listtime", "listed_at")]),
    "stg_categories": ("categories", [
        ("catid", "category_id"), ("catgroup", "category_group"),
        ("catname", "category_name"), ("catdesc", "category_description")]),
    "stg_dates": ("calendar_days", [
        ("dateid", "date_id"), ("caldate", "date"), ("day", "day"), ("week", "week"),
        ("month", "month"), ("qtr", "quarter"), ("year", "year"), ("holiday", "is_holiday")]),
}

STAGED_MODELS = list(STAGING)


def staged_schema(model: str) -> T.StructType:
    """Schema of a staged model: its source's declared types under the staged names."""
    source, pairs = STAGING[model]
    declared = SOURCE_SCHEMAS[source]
    return T.StructType([T.StructField(dst, declared[src].dataType, True) for src, dst in pairs])


def rename(df: DataFrame, model: str) -> DataFrame:
    """Select and rename a source's columns for a staged model; extra columns drop out."""
    _, pairs = STAGING[model]
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def stage(sources: SourceSet, model: str) -> DataFrame:
    """Scan a model's source with its declared schema and rename it."""
    source, _ = STAGING[model]
    return rename(sources.read(source), model)


def stage_all(sources: SourceSet) -> dict[str, DataFrame]:
    return {m: stage(sources, m) for m in STAGED_MODELS}


def staging_view_sql(model: str, path: str) -> str:
    """``SELECT`` text of a staged view over a Parquet source file."""
    _, pairs = STAGING[model]
    cols = ", ".join(src if src == dst else f"{src} AS {dst}" for src, dst in pairs)
    return f"SELECT {cols} FROM parquet.`{path}`"


def register_staging_view(spark: SparkSession, sources: SourceSet, model: str) -> DataFrame:
    """Check a model's source against its declared schema, then expose the staged
    model as a view that re-reads the source on every use; return the view."""
    source, _ = STAGING[model]
    sources.read(source)  # schema check: a missing source or column fails here
    register_sql_view(spark, model, staging_view_sql(model, sources.paths[source]))
    return spark.table(model)


def register_staging_views(spark: SparkSession, sources: SourceSet) -> list[str]:
    """Expose all seven staged models as views over their sources."""
    for model in STAGED_MODELS:
        register_staging_view(spark, sources, model)
    return STAGED_MODELS


def stage_feed(feed: DataFrame, stg_dates: DataFrame) -> DataFrame:
    """Feed rows in the layout of ``stg_sales``.

    The feed writes a day as yyyymmdd, which becomes the calendar's id; NULL if it has none.
    """
    days = stg_dates.select(F.col("date_id").alias("_day_id"), "date")
    return (feed.withColumn("date", written_date(F.col("date_id"))).join(days, "date", "left")
            .withColumns({"date_id": F.col("_day_id"), "quantity_sold": F.col("qty_sold")})
            .select(*staged_schema("stg_sales").fieldNames()))
