"""Replaying daily incremental fact loads as sales arrive.

For each calendar day D of a window that holds a sale, the run for D sees the
sales that arrived before the first sale of D (``sale_id`` is arrival order):
``sale_id < S(D)``, with ``S(D)`` the smallest sale id whose ``sale_at`` is on
D. The first run builds the fact from what it sees; each later run applies the
incremental rule: batch = visible rows with ``sale_at`` strictly after the
stored maximum minus the lookback (every visible row if nothing is stored),
then delete the batch's sale ids and insert the batch.

Nothing is run one load after another; three facts give the result directly:

* The stored maximum never falls: the row that holds it is either in the next
  batch again or left alone. So a run's cutoff is the latest ``sale_at`` that any
  earlier run saw, minus the lookback.
* A sale id is last rewritten by the last run that sees it and whose cutoff lies
  before the id's latest ``sale_at``. Its rows after that cutoff are what stays.
* An id that no later run rewrites keeps the rows that the first run saw.

Both bounds of that last run are binary searches, and a table of at most
runs x runs entries, however large the fact is, names the run.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import broadcast_if_small, ts_literal

EPOCH = datetime(1970, 1, 1)


def run_thresholds(sales: DataFrame, start: date, end: date) -> list[int]:
    """``S(D)`` for each day of [start, end] holding a sale, in day order.

    One row per day of the window comes back, a bounded list.
    """
    day = F.to_date("sale_at")
    rows = (sales.where(day.between(F.lit(start), F.lit(end)) & F.col("sale_id").isNotNull())
            .groupBy(day.alias("day")).agg(F.min("sale_id").alias("s"))
            .orderBy("day").collect())
    return [r["s"] for r in rows]


def _below(df: DataFrame, value: str, bounds: list[int], out: str) -> DataFrame:
    """Add ``out``: how many of the rising ``bounds`` are at or below ``value`` (a binary search)."""
    searched = Bucketizer(splits=[float("-inf"), *map(float, bounds), float("inf")],
                          inputCol="_searched", outputCol="_found")
    value_or_least = F.coalesce(F.col(value).cast("double"), F.lit(float("-inf")))
    return (searched.transform(df.withColumn("_searched", value_or_least))
            .withColumn(out, F.col("_found").cast("int")).drop("_searched", "_found"))


def _last_runs(sees: list[int], cutoffs: list[int], id_ranges: int) -> pa.Table:
    """Cutoff of the last run that takes a sale, by cutoffs passed and id range.

    ``sees`` holds the last id range that each run sees, ``cutoffs`` their cutoffs,
    which never fall. Ranges that no run takes have no entry.
    """
    last, passed, parts = np.full(id_ranges, -1), 0, []
    for run, cutoff in enumerate(cutoffs):
        last[:sees[run] + 1] = run
        if run + 1 == len(cutoffs) or cutoffs[run + 1] != cutoff:
            passed += 1
            taken = np.flatnonzero(last >= 0)
            parts.append((np.full(len(taken), passed), taken, np.array(cutoffs)[last[taken]]))
    return pa.table([np.concatenate(column) for column in zip(*parts)], ["_passed", "_range", "_after"])


def replay_daily_loads(fact: DataFrame, sales: DataFrame, start: date, end: date,
                       lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """The fact after replaying one incremental load per sale day of [start, end].

    ``fact`` is the fact built from all sales (its rows depend only on their
    own sale and the dimensions); ``sales`` has ``sale_id`` and ``sale_at``. Runs
    that see no sale leave nothing stored, so the first one that sees any builds the
    fact. If none of its sales has a time, later runs find nothing newer.
    """
    thresholds = run_thresholds(sales, start, end)
    bounds = sorted(set(thresholds))
    rows = fact.where(F.col("sale_id").isNotNull()).withColumn(
        "_at", F.timestamp_diff("MICROSECOND", ts_literal(EPOCH), F.col("sale_at")))
    rows = _below(rows, "sale_id", bounds, "_range")
    # One row for each range of ids between two thresholds.
    latest = {r["_range"]: r["at"] for r in rows.groupBy("_range").agg(F.max("_at").alias("at")).collect()}
    sees = [bounds.index(s) for s in thresholds]
    first = next((i for i, seen in enumerate(sees) if latest and seen >= min(latest)), None)
    if first is None:
        return fact.limit(0)
    at_first = F.col("sale_id") < thresholds[first]
    nothing = float("-inf")
    by_range = list(accumulate((nothing if latest.get(i) is None else latest[i] for i in range(len(bounds))), max))
    stored = list(accumulate((by_range[seen] for seen in sees[first:]), max))
    if stored[0] == nothing or len(stored) == 1:
        return fact.where(at_first)
    cutoffs = [at - lookback // timedelta(microseconds=1) for at in stored[:-1]]
    last_runs = fact.sparkSession.createDataFrame(_last_runs(sees[first + 1:], cutoffs, len(bounds)))
    # A cutoff lies strictly before a time if it is at or below the microsecond before it.
    # An id's only row is its latest, so just the few ids with several rows are looked up.
    several = (rows.groupBy("sale_id").agg(F.max("_at").alias("_latest"), F.count(F.lit(1)).alias("_rows"))
               .where("_rows > 1").drop("_rows"))
    rows = (rows.join(broadcast_if_small(several), "sale_id", "left")
            .withColumn("_before", F.coalesce("_latest", "_at") - 1))
    rows = _below(rows, "_before", sorted(set(cutoffs)), "_passed")
    return (rows.join(F.broadcast(last_runs), ["_passed", "_range"], "left")
            .where(F.when(F.col("_after").isNotNull(), F.col("_at") > F.col("_after")).otherwise(at_first))
            .select(*fact.columns))
