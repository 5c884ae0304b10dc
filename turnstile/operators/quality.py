"""Data-quality checks.

Each primitive returns the violating rows (or values), so an empty result
passes. The suite runner counts failures for many checks at once: every
row-predicate check on a model (not-null, positive, singular tests) becomes a
``count_if`` in one aggregate, so a model is scanned once for all of them
instead of once per check. Grouped checks (unique, accepted values) and
referential checks are one aggregation or anti join each.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---- primitives -----------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value seen more than once, with its row count as ``occurrences``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Each value outside ``values`` with its row count; NULL passes; comparison is exact."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field_name``.

    The parent side is reduced to its distinct keys before the anti join.
    """
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def is_positive_violation(column: str) -> Column:
    """A value at or below zero; NULL passes."""
    return F.col(column) <= 0


def check_is_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows with ``column <= 0``."""
    return df.where(is_positive_violation(column))


def negative_revenue_violation() -> Column:
    return F.col("net_revenue") < 0


def commission_not_below_price_violation() -> Column:
    return F.col("commission") >= F.col("price_paid")


def check_non_negative_revenue(fact: DataFrame) -> DataFrame:
    """Fact rows with negative net revenue; zero and NULL pass."""
    return fact.where(negative_revenue_violation())


def check_commission_below_price(fact: DataFrame) -> DataFrame:
    """Fact rows whose commission is not below the price paid; NULLs pass."""
    return fact.where(commission_not_below_price_violation())


# ---- the check list -------------------------------------------------------

ROW_KINDS = {"not_null", "is_positive", "singular"}


@dataclass(frozen=True)
class Check:
    """One data check on one model column (``column`` is None for singular tests)."""

    model: str
    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None
    name: str | None = None  # report name of a singular test

    @property
    def check_name(self) -> str:
        return self.name if self.kind == "singular" else self.kind

    def violation(self) -> Column:
        """Row predicate of a row-level check."""
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "is_positive":
            return is_positive_violation(self.column)
        if self.kind == "singular":
            return SINGULAR_TESTS[self.name]()
        raise ValueError(f"{self.kind} is not a row check")


# Singular tests on the fact, by report name.
SINGULAR_TESTS = {
    "assert_positive_revenue": negative_revenue_violation,
    "assert_commission_less_than_price": commission_not_below_price_violation,
}


CATEGORY_GROUPS = ("Sports", "Shows", "Concerts")
BUYER_SEGMENTS = ("VIP", "Regular", "Occasional", "Inactive")
SELLER_SEGMENTS = ("Power Seller", "Active Seller", "New Seller", "Buyer Only")
INTEREST_SEGMENTS = ("Sports", "Concerts", "Shows", "General")

NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "stg_sales": ["sale_id", "listing_id", "seller_id", "buyer_id", "event_id",
                  "price_paid", "quantity_sold"],
    "stg_users": ["user_id", "email"],
    "stg_events": ["event_id", "venue_id", "category_id"],
    "stg_venues": ["venue_id", "venue_name"],
    "stg_listings": ["listing_id", "num_tickets", "price_per_ticket"],
    "stg_categories": ["category_id", "category_group"],
    "stg_dates": ["date_id", "year"],
    "int_sales_enriched": ["sale_id", "event_id", "buyer_id", "seller_id", "price_paid",
                           "net_revenue", "commission_rate"],
    "int_user_stats": ["user_id", "username", "total_purchases", "total_spent",
                       "total_listings"],
    "fct_sales": ["fct_sale_sk", "sale_id", "event_id", "buyer_id", "seller_id",
                  "price_paid", "net_revenue"],
    "dim_users": ["user_id", "total_purchases", "total_spent"],
    "mart_sales_by_category": ["category_name", "sale_year", "gross_revenue", "net_revenue"],
    "mart_top_events": ["event_id", "event_name"],
    "mart_venue_performance": ["venue_id", "venue_name"],
    "mart_user_segments": ["user_id", "buyer_segment", "seller_segment", "interest_segment"],
}

UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("stg_sales", "sale_id"), ("stg_users", "user_id"), ("stg_events", "event_id"),
    ("stg_venues", "venue_id"), ("stg_listings", "listing_id"),
    ("stg_categories", "category_id"), ("stg_dates", "date_id"),
    ("int_sales_enriched", "sale_id"), ("int_user_stats", "user_id"),
    ("fct_sales", "fct_sale_sk"), ("fct_sales", "sale_id"), ("dim_users", "user_id"),
    ("mart_venue_performance", "venue_id"), ("mart_user_segments", "user_id"),
]

ACCEPTED_VALUES: list[tuple[str, str, tuple[str, ...]]] = [
    ("stg_categories", "category_group", CATEGORY_GROUPS),
    ("fct_sales", "category_group", CATEGORY_GROUPS),
    ("mart_user_segments", "buyer_segment", BUYER_SEGMENTS),
    ("mart_user_segments", "seller_segment", SELLER_SEGMENTS),
    ("mart_user_segments", "interest_segment", INTEREST_SEGMENTS),
]

RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("fct_sales", "buyer_id", "dim_users", "user_id"),
    ("fct_sales", "seller_id", "dim_users", "user_id"),
]

POSITIVE_COLUMNS: list[tuple[str, str]] = [
    ("int_sales_enriched", "price_paid"), ("int_sales_enriched", "net_revenue"),
    ("fct_sales", "price_paid"), ("fct_sales", "net_revenue"),
    ("mart_top_events", "gross_revenue"), ("mart_top_events", "net_revenue"),
    ("mart_top_events", "total_tickets_sold"),
    ("mart_venue_performance", "total_net_revenue"),
]


def warehouse_checks() -> list[Check]:
    """The warehouse's 86 checks in report order."""
    checks: list[Check] = []
    for model, cols in NOT_NULL_COLUMNS.items():
        checks += [Check(model, "not_null", c) for c in cols]
    checks += [Check(m, "unique", c) for m, c in UNIQUE_COLUMNS]
    checks += [Check(m, "accepted_values", c, values=v) for m, c, v in ACCEPTED_VALUES]
    checks += [Check(m, "relationships", c, parent=p, parent_field=f)
               for m, c, p, f in RELATIONSHIPS]
    checks += [Check(m, "is_positive", c) for m, c in POSITIVE_COLUMNS]
    checks += [Check("fct_sales", "singular", name="assert_positive_revenue"),
               Check("fct_sales", "singular", name="assert_commission_less_than_price")]
    return checks


def checks_for(models: list[str], kinds: set[str] | None = None) -> list[Check]:
    return [c for c in warehouse_checks()
            if c.model in models and (kinds is None or c.kind in kinds)]


# ---- running checks -------------------------------------------------------

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def _row_check_counts(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """One pass over ``df``: a ``count_if`` per check, unpivoted to one row per check."""
    aggs = [F.count_if(c.violation()).alias(f"c{i}") for i, c in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(model).alias("model"), F.lit(c.check_name).alias("check_name"),
                     F.lit(c.column).cast("string").alias("column_name"),
                     F.col(f"c{i}").cast("long").alias("failures"))
            for i, c in enumerate(checks)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _count_rows(df: DataFrame, check: Check) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(check.model).alias("model"), F.lit(check.check_name).alias("check_name"),
        F.lit(check.column).cast("string").alias("column_name"), "failures")


def count_failures(models: Mapping[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure count per check as (model, check_name, column_name, failures).

    Row checks on the same model share one aggregate; a check whose model is
    not in ``models`` is an error.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_KINDS:
            by_model.setdefault(c.model, []).append(c)
    for model, row_checks in by_model.items():
        parts.append(_row_check_counts(model, models[model], row_checks))
    for c in checks:
        if c.kind == "unique":
            parts.append(_count_rows(check_unique(models[c.model], c.column), c))
        elif c.kind == "accepted_values":
            parts.append(_count_rows(
                check_accepted_values(models[c.model], c.column, list(c.values)), c))
        elif c.kind == "relationships":
            parts.append(_count_rows(check_relationships(
                models[c.model], c.column, models[c.parent], c.parent_field), c))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_status(counts: DataFrame) -> DataFrame:
    """Add ``status``: 'pass' when there are no failures, else 'fail'."""
    return counts.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def quality_report(models: Mapping[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Run checks (by default all 86) and report one row per check with its status."""
    return with_status(count_failures(models, checks or warehouse_checks()))


# ---- per-kind reports -----------------------------------------------------

def not_null_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column_name, failures) for every not-null check."""
    return count_failures(models, [c for c in warehouse_checks() if c.kind == "not_null"]) \
        .select("model", "column_name", "failures")


def is_positive_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column_name, failures) for every positivity check."""
    return count_failures(models, [c for c in warehouse_checks() if c.kind == "is_positive"]) \
        .select("model", "column_name", "failures")


def unique_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every duplicated non-NULL key value, as (model, column_name, value, occurrences)."""
    parts = [check_unique(models[m], c).select(
        F.lit(m).alias("model"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("value"), "occurrences")
        for m, c in UNIQUE_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every rejected value, as (model, column_name, value, occurrences)."""
    parts = [check_accepted_values(models[m], c, list(v)).select(
        F.lit(m).alias("model"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("value"), "occurrences")
        for m, c, v in ACCEPTED_VALUES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationships_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every orphan child row, as (column_name, sale_id, orphan_id)."""
    parts = [check_relationships(models[m], c, models[p], f).select(
        F.lit(c).alias("column_name"), F.col("sale_id"), F.col(c).alias("orphan_id"))
        for m, c, p, f in RELATIONSHIPS]
    return parts[0].unionByName(parts[1])


def empty_report(spark: SparkSession) -> DataFrame:
    return with_status(spark.createDataFrame([], REPORT_SCHEMA))
