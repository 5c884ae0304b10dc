"""The set-based replay of daily loads against running the loads one by one."""

import collections
from datetime import timedelta

import pytest

from turnstile import runs
from turnstile.plans.replay import run_thresholds


def sequential_replay(fact_rows, thresholds, lookback=timedelta(days=1)):
    state = None
    for s in thresholds:
        visible = [r for r in fact_rows if r["sale_id"] is not None and r["sale_id"] < s]
        if not state:
            state = list(visible)
            continue
        times = [r["sale_at"] for r in state if r["sale_at"] is not None]
        if not times:
            continue
        cutoff = max(times) - lookback
        batch = [r for r in visible if r["sale_at"] is not None and r["sale_at"] > cutoff]
        keys = {r["sale_id"] for r in batch if r["sale_id"] is not None}
        state = [r for r in state if r["sale_id"] is None or r["sale_id"] not in keys] + batch
    return state or []


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replay_matches_sequential_loads(spark, data_root, which):
    source_dir = f"{data_root}/{which}"
    got = collections.Counter(tuple(r) for r in runs.incremental_daily_replay(spark, source_dir).collect())
    fact = runs.fct_sales(spark, source_dir).collect()
    sales = runs.stg_sales(spark, source_dir)
    thresholds = run_thresholds(sales, runs.REPLAY_START, runs.REPLAY_END)
    expect = collections.Counter(tuple(r) for r in sequential_replay(fact, thresholds))
    assert got == expect


def test_replay_on_steady_arrivals_with_late_rows(spark):
    """Made-up sales arriving in order, two a day from a month before the
    window, some a few days late and one correction, so every run's batch is a
    contiguous range of runs."""
    import datetime as dt
    import random

    from turnstile.plans.replay import replay_daily_loads

    rng = random.Random(5)
    rows, sale_id = [], 0
    start = dt.datetime(2024, 12, 1, 9)
    for day in range(90):
        for slot in range(2):
            sale_id += 1
            late = rng.random() < 0.15
            at = start + dt.timedelta(days=day - (rng.randint(1, 4) if late else 0), hours=slot)
            rows.append((sale_id, at, f"v{sale_id}"))
    rows.append((sale_id + 1, rows[10][1], "correction of 11"))
    rows[-1] = (11, rows[-1][1], "correction of 11")
    fact = spark.createDataFrame(rows, "sale_id bigint, sale_at timestamp_ntz, v string")
    got = collections.Counter(tuple(r) for r in replay_daily_loads(
        fact, fact, dt.date(2025, 1, 1), dt.date(2025, 3, 1)).collect())
    thresholds = run_thresholds(fact, dt.date(2025, 1, 1), dt.date(2025, 3, 1))
    expect = collections.Counter(tuple(r) for r in sequential_replay(fact.collect(), thresholds))
    assert got == expect
