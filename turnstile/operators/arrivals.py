"""How late sales arrive, and what daily incremental loads miss because of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.columns import ts_literal

LOOKBACK_DAYS = (1, 3, 7, 30)


def timed_arrivals(sales: DataFrame, arrivals: DataFrame, load_hour: int = 6) -> DataFrame:
    """Each sale with its arrival, as ``saletime``, ``delay_days`` and ``load``.

    ``load`` numbers the daily loads, which run at ``load_hour``; it is the first one at
    or after the arrival. Sales without a time or arrival are left out, and so are
    those dated after their arrival, since one of them would hide all later sales.
    """
    start = ts_literal(f"1970-01-01 {load_hour:02}:00:00")
    day = 24 * 3600 * 1_000_000
    return (sales.select("salesid", "saletime").join(arrivals.select("salesid", "arrived_at"), "salesid")
            .where("saletime <= arrived_at")
            .select("saletime", F.timestamp_diff("DAY", "saletime", "arrived_at").cast("int").alias("delay_days"),
                    F.ceil(F.timestamp_diff("MICROSECOND", start, "arrived_at") / day).cast("int").alias("load")))


def late_arrival_profile(timed: DataFrame, lookbacks: tuple[int, ...] = LOOKBACK_DAYS) -> DataFrame:
    """Per lookback and arrival delay, the sales that daily loads would miss.

    ``timed`` comes from ``timed_arrivals`` and is read twice. A load takes sales
    later than the latest one of all loads before it, minus the lookback. Only one
    row for each day is ordered to find those latest times.
    """
    loads = timed.groupBy("load").agg(F.max("saletime").alias("_latest"))
    before = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    stored = loads.select("load", F.max("_latest").over(before).alias("_stored"))
    late = {n: F.col("saletime") <= F.timestamp_add("DAY", F.lit(-n), "_stored") for n in lookbacks}
    counted = timed.join(stored, "load").groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("sales"), *[F.count_if(cond).alias(f"_{n}") for n, cond in late.items()])
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("lookback_days"), F.col(f"_{n}").alias("missed"))
                               for n in lookbacks]))
    return (counted.select("delay_days", "sales", each.alias("_of"))
            .select("_of.lookback_days", "delay_days", "sales", "_of.missed",
                    (F.col("_of.missed") / F.col("sales")).alias("missed_share")))
