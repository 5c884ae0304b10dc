"""Freshness of a table: the age of its newest row against warn and error limits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_literal

MICROS_PER_HOUR = 3_600_000_000


def freshness_status(newest: Column, now: Column, warn_hours: float, error_hours: float) -> Column:
    """'error' past ``error_hours`` or with no row, 'warn' past ``warn_hours``, else 'pass'.

    Exactly at a limit is not past it.
    """
    age = F.timestamp_diff("MICROSECOND", newest, now)
    return (F.when(newest.isNull() | (age > F.lit(int(error_hours * MICROS_PER_HOUR))), "error")
             .when(age > F.lit(int(warn_hours * MICROS_PER_HOUR)), "warn")
             .otherwise("pass"))


def freshness(df: DataFrame, column: str, now: datetime,
              warn_hours: float = 25, error_hours: float = 48) -> DataFrame:
    """One row: newest value of ``column``, its age in hours at ``now`` and a status.

    A global ``max`` is a partial aggregate, so each task sends one value.
    """
    now_col = ts_literal(now)
    newest = df.agg(F.max(column).alias("newest"))
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), now_col).cast("double") / MICROS_PER_HOUR
    return newest.select(
        F.col("newest").cast("timestamp_ntz").alias("newest"),
        age.alias("age_hours"),
        freshness_status(F.col("newest"), now_col, warn_hours, error_hours).alias("status"))


def source_freshness(tables: dict[str, tuple[DataFrame, str]], now: datetime,
                     warn_hours: float = 25, error_hours: float = 48) -> DataFrame:
    """(source, column_name, newest, age_hours, status) for several tables."""
    parts = [freshness(df, col, now, warn_hours, error_hours).select(
        F.lit(name).alias("source"), F.lit(col).alias("column_name"), "*")
        for name, (df, col) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
