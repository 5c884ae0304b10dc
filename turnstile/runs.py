"""Runnable jobs over a folder of raw source tables.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet file per source (``ticket_sales.parquet``, ``members.parquet``, ...),
and returns a DataFrame. Jobs that store state (tables, history, checkpoints)
write it below the session's checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_literal
from turnstile.operators import arrivals, contracts, quality
from turnstile.operators.freshness import source_freshness as freshness_report
from turnstile.operators.history import as_of, integrity_violations
from turnstile.operators.reports import recent_activity
from turnstile.plans import intermediate, marts, trends
from turnstile.plans.backtest import bought_before_and_after, recommendation_backtest as backtest
from turnstile.plans.category_upkeep import CategoryMart, arrived_fact, load_on_or_after
from turnstile.plans.recommendations import event_recommendations as recommend_events
from turnstile.plans.replay import replay_daily_loads
from turnstile.plans.jobs import (
    SNAPSHOT_KEY,
    WarehouseJob,
    intermediate_layer_build as build_intermediate_layer,
    marts_layer_build as build_marts_layer,
    materialize,
    pr_isolated_build as build_pr_isolated,
    staging_layer_build as build_staging_layer,
)
from turnstile.plans.models import ALL_MODELS, INPUTS, INTERMEDIATE_MODELS, LazyModels
from turnstile.plans.staging import (
    STAGED_MODELS,
    register_staging_view,
    rename,
    stage,
    staged_schema,
)
from turnstile.session import apply_conf, new_work_dir
from turnstile.sources.tables import SourceSet, read_source, source_path
from turnstile.sources.warehouse import Warehouse

# Fixed clock of the scheduled run the reports describe (06:00 UTC daily).
RUN_TIME = datetime(2026, 7, 1, 6, 0, 0)
# Point in time of the user view.
USERS_AS_OF = datetime(2026, 4, 15, 0, 0, 0)
# When the recommendations under test were made.
BACKTEST_TIME = datetime(2026, 1, 1)
PR_NUMBER = 9
# Window of the replayed daily loads.
REPLAY_START = date(2025, 1, 1)
REPLAY_END = date(2026, 6, 30)


def _sources(spark: SparkSession, source_dir: str) -> SourceSet:
    apply_conf(spark)
    return SourceSet.from_folder(spark, source_dir)


def _lazy(spark: SparkSession, source_dir: str) -> LazyModels:
    return LazyModels(_sources(spark, source_dir))


def _job(spark: SparkSession, source_dir: str, purpose: str, pr=None) -> WarehouseJob:
    sources = _sources(spark, source_dir)
    return WarehouseJob(spark, sources, Warehouse(spark, new_work_dir(spark, purpose)), pr=pr)


def _closure(models: list[str]) -> list[str]:
    """``models`` and everything they read, in build order (staging excluded)."""
    need: set[str] = set()
    todo = list(models)
    while todo:
        m = todo.pop()
        if m not in need:
            need.add(m)
            todo += INPUTS.get(m, [])
    return [m for m in ALL_MODELS if m in need and m not in STAGED_MODELS
            and m != "users_snapshot"]


def _stored_models(spark: SparkSession, source_dir: str, models: list[str]):
    """Models for checks: the intermediate tables they need are written once and
    read back; the fact and marts are plans over those stored tables."""
    job = _job(spark, source_dir, "checks")
    stored = materialize(job, [m for m in _closure(models) if m in INTERMEDIATE_MODELS])
    return LazyModels(job.sources, {m: stored[m] for m in job.built})


def _enriched_once(spark: SparkSession, source_dir: str, purpose: str) -> LazyModels:
    """Models that all read one stored copy of the enriched sales."""
    job = _job(spark, source_dir, purpose)
    enriched = job.warehouse.replace(LazyModels(job.sources)["int_sales_enriched"], "int_sales_enriched", "reports")
    return LazyModels(job.sources, {"int_sales_enriched": enriched})


# ---- staging ---------------------------------------------------------------
# Each staged model is registered as a view (under its own name) over its
# source file, re-read on every use, and returned.

def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_sales")


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_users")


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_events")


def stg_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_venues")


def stg_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_listings")


def stg_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_categories")


def stg_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_staging_view(spark, _sources(spark, source_dir), "stg_dates")


# ---- intermediate and marts ----------------------------------------------

def int_sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir)["int_sales_enriched"]


def int_user_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir)["int_user_stats"]


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.enforce_contract(_lazy(spark, source_dir)["fct_sales"], "fct_sales")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.enforce_contract(_lazy(spark, source_dir)["dim_users"], "dim_users")


def buyer_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return intermediate.buyer_rollup(_lazy(spark, source_dir)["int_sales_enriched"])


def seller_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return intermediate.seller_rollup(_lazy(spark, source_dir)["int_sales_enriched"])


def listing_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return intermediate.listing_rollup(_lazy(spark, source_dir)["stg_listings"])


def sales_with_venue(spark: SparkSession, source_dir: str) -> DataFrame:
    return intermediate.sales_with_venue(_lazy(spark, source_dir)["int_sales_enriched"])


def mart_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir)["mart_sales_by_category"]


def mart_top_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir)["mart_top_events"]


def mart_venue_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir)["mart_venue_performance"]


def mart_user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir)["mart_user_segments"]


def top_events_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked events; the mart is stored first, since ranking reads it several times."""
    job = _job(spark, source_dir, "ranked-events")
    events = job.warehouse.replace(LazyModels(job.sources)["mart_top_events"], "mart_top_events", "reports")
    return marts.top_events_ranked(events)


def sales_by_buyer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per buyer segment; fact and segments both come from enriched sales stored once."""
    m = _enriched_once(spark, source_dir, "buyer-segments")
    return marts.sales_by_buyer_segment(m["fct_sales"], m["mart_user_segments"])


def sales_by_segment_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by what buyers liked and where they lived when they bought."""
    return marts.sales_by_segment_at_purchase(fct_sales(spark, source_dir),
                                              _extract_history(spark, source_dir).read())


def venue_event_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.venue_event_fill(_lazy(spark, source_dir)["int_sales_enriched"])


def approx_top_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_top_events(_lazy(spark, source_dir)["int_sales_enriched"])


def approx_venue_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_venue_performance(_lazy(spark, source_dir)["int_sales_enriched"])


# ---- checks ----------------------------------------------------------------

def _all_check_models(spark: SparkSession, source_dir: str):
    return _stored_models(spark, source_dir, list(quality.NOT_NULL_COLUMNS))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_report(_all_check_models(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_report(_all_check_models(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_values_report(
        _stored_models(spark, source_dir, ["fct_sales", "mart_user_segments"]))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.relationships_report(
        _stored_models(spark, source_dir, ["fct_sales", "dim_users"]))


def check_is_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.is_positive_report(_stored_models(
        spark, source_dir, ["fct_sales", "mart_top_events", "mart_venue_performance"]))


SINGULAR_COLUMNS = ["fct_sale_sk", "sale_id", "price_paid", "commission", "net_revenue"]


def check_non_negative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _lazy(spark, source_dir)["fct_sales"]
    return quality.check_non_negative_revenue(fact).select(*SINGULAR_COLUMNS)


def check_commission_below_price(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _lazy(spark, source_dir)["fct_sales"]
    return quality.check_commission_below_price(fact).select(*SINGULAR_COLUMNS)


def contract_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _lazy(spark, source_dir)
    return contracts.schema_check(spark, m["fct_sales"], "fct_sales").unionByName(
        contracts.schema_check(spark, m["dim_users"], "dim_users"))


def contract_not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _lazy(spark, source_dir)
    return contracts.not_null_check(m["fct_sales"], "fct_sales").unionByName(
        contracts.not_null_check(m["dim_users"], "dim_users"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(_all_check_models(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return freshness_report({"ticket_sales": (src["ticket_sales"], "saletime"),
                             "listings": (src["listings"], "listtime")}, RUN_TIME)


# ---- reports -----------------------------------------------------------------

def recent_query_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_conf(spark)
    log = read_source(spark, source_path(source_dir, "query_history"), "query_history")
    return recent_activity(log, k=50)


# ---- layer builds and the daily run --------------------------------------------

def daily_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every layer in order, each model checked before its dependants are built."""
    return _job(spark, source_dir, "daily-refresh").refresh(snapshot_ts=RUN_TIME)


def quarantined_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every layer from the source rows that break no check; the others are set aside with their faults."""
    report = _job(spark, source_dir, "quarantined-refresh").quarantined_refresh(snapshot_ts=RUN_TIME)
    return report.select("model", "rows", "rows_quarantined", "failed_checks")


def staging_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_staging_layer(_job(spark, source_dir, "staging-build"))


def intermediate_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_intermediate_layer(_job(spark, source_dir, "intermediate-build"))


def marts_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the intermediate layer, then build the marts layer from the stored tables."""
    job = _job(spark, source_dir, "marts-build")
    build_intermediate_layer(job)
    marts_job = WarehouseJob(spark, job.sources, job.warehouse)
    return build_marts_layer(marts_job)


def pr_isolated_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_pr_isolated(_job(spark, source_dir, "pr-build", pr=PR_NUMBER), RUN_TIME)


def sales_fact_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _job(spark, source_dir, "fact-backfill").full_refresh_fact()


# ---- user history ------------------------------------------------------------

def _extract_history(spark: SparkSession, source_dir: str):
    """Run the user snapshot once per member extract, oldest first; return the table."""
    job = _job(spark, source_dir, "users-history")
    extracts = job.sources["member_extracts"]
    history = job.history()
    # The run times: one per extract, a handful of values.
    times = [r[0] for r in extracts.select("extracted_at").distinct()
             .orderBy("extracted_at").collect()]
    for t in times:
        source = rename(extracts.where(F.col("extracted_at") == ts_literal(t)), "stg_users")
        history.apply(source, t)
    return history


HISTORY_COLUMNS = ([f.name for f in staged_schema("stg_users").fields]
                   + ["scd_id", "updated_at", "valid_from", "valid_to"])


def users_history_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _extract_history(spark, source_dir).read().select(*HISTORY_COLUMNS)


def users_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _extract_history(spark, source_dir).read()
    return as_of(history, USERS_AS_OF, HISTORY_COLUMNS[:18])


def snapshot_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_violations(_extract_history(spark, source_dir).read(), SNAPSHOT_KEY)


# ---- replay of daily incremental loads -----------------------------------------

def incremental_daily_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after one incremental load per sale day of the replay window."""
    return _replayed(_job(spark, source_dir, "daily-replay"))[0]


def _replayed(job: WarehouseJob) -> tuple[DataFrame, DataFrame]:
    """The replayed fact and the full one, which is stored so that its joins run once."""
    full = job.warehouse.replace(contracts.enforce_contract(job.fact_source(), "fct_sales"), "fct_sales_all", "replay")
    sales = stage(job.sources, "stg_sales").select("sale_id", "sale_at")
    return replay_daily_loads(full, sales, REPLAY_START, REPLAY_END), full


def sales_fact_month_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact as daily loads leave it, then rewrite the months that lack late sales."""
    job = _job(spark, source_dir, "month-repair")
    replayed, full = _replayed(job)
    job.fact_table().replace(replayed)
    return job.repair_fact_months(full)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of sales that daily loads miss, by arrival delay and lookback."""
    job = _job(spark, source_dir, "late-arrivals")
    timed = job.warehouse.replace(
        arrivals.timed_arrivals(job.sources["ticket_sales"], job.sources["sale_arrivals"]), "timed_arrivals", "reports")
    return arrivals.late_arrival_profile(timed)


# ---- trends --------------------------------------------------------------------

def revenue_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue per category group beside the year before."""
    job = _job(spark, source_dir, "revenue-trends")
    models = LazyModels(job.sources)
    weekly = job.warehouse.stage(trends.weekly_revenue(models["fct_sales"]), "weekly_revenue", "reports")
    return trends.revenue_trends(weekly, models["stg_dates"])


def buyer_segment_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per month by the buyer segments they were in before and after it."""
    job = _job(spark, source_dir, "segment-movement")
    models = LazyModels(job.sources)
    enriched = job.warehouse.stage(
        models["int_sales_enriched"].select("buyer_id", "sale_at", "price_paid"), "purchases", "reports")
    moves = job.warehouse.stage(trends.segment_moves(models["stg_users"], enriched), "segment_moves", "reports")
    return trends.buyer_segment_movement(models["stg_users"], enriched, moves)


def category_mart_daily_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each row of the category mart that a daily load added or changed, load by load."""
    job = _job(spark, source_dir, "category-upkeep")
    arrived = job.sources["sale_arrivals"].select(F.col("salesid").alias("sale_id"), "arrived_at")
    mart = CategoryMart(job.warehouse)
    latest = arrived.agg(F.max("arrived_at")).first()[0] or RUN_TIME
    mart.load(arrived, lambda new: arrived_fact(job.sources, new), load_on_or_after(latest))
    return mart.log()


# ---- recommendations --------------------------------------------------------------

def _recommended(job: WarehouseJob, models: LazyModels, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Ten events per user at a time, from what ``models`` know, and the users' segments."""
    enriched = job.warehouse.stage(models["int_sales_enriched"], "int_sales_enriched", "recs")
    segments = job.warehouse.stage(marts.mart_user_segments(intermediate.int_user_stats(
        models["stg_users"], enriched, models["stg_listings"])), "mart_user_segments", "recs")
    showings = intermediate.event_details(models["stg_events"], models["stg_categories"], models["stg_venues"])
    return recommend_events(enriched, showings, segments, now, k=10), segments


def known_at(models: LazyModels, now: datetime) -> LazyModels:
    """The models as they were at a time: from the sales and listings before it."""
    return LazyModels(models.sources, {
        "stg_sales": models["stg_sales"].where(F.col("sale_at") < ts_literal(now)),
        "stg_listings": models["stg_listings"].where(F.col("listed_at") < ts_literal(now))})


def event_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten upcoming events per user, by the user's and like users' purchases."""
    job = _job(spark, source_dir, "recommendations")
    return _recommended(job, LazyModels(job.sources), RUN_TIME)[0]


def recommendation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether recommendations made at the start of 2026 met later purchases, beside plain popularity."""
    job = _job(spark, source_dir, "recommendation-backtest")
    models, now = LazyModels(job.sources), BACKTEST_TIME
    recommended, segments = _recommended(job, known_at(models, now), now)
    bought = job.warehouse.stage(bought_before_and_after(models["stg_sales"], now), "bought", "recs")
    return backtest(bought, segments, models["stg_events"], recommended, now)
