"""User history over the member extracts against a plain-Python type-2 history."""

from collections import Counter

import pyarrow.parquet as pq

from turnstile import runs
from turnstile.plans.jobs import SNAPSHOT_TRACKED
from turnstile.plans.staging import STAGING


def brute_history(source_dir):
    rows = pq.read_table(f"{source_dir}/member_extracts.parquet").to_pylist()
    pairs = STAGING["stg_users"][1]
    open_rows, closed = {}, []
    for t in sorted({r["extracted_at"] for r in rows}):
        seen = set()
        for r in rows:
            if r["extracted_at"] != t:
                continue
            staged = tuple(r[src] for src, _ in pairs)
            if staged in seen:
                continue
            seen.add(staged)
            rec = dict(zip([dst for _, dst in pairs], staged))
            key = rec["user_id"]
            cur = open_rows.get(key)
            if cur is None or any(cur[c] != rec[c] for c in SNAPSHOT_TRACKED):
                if cur is not None:
                    closed.append({**cur, "valid_to": t})
                open_rows[key] = {**rec, "valid_from": t, "valid_to": None}
    return closed + list(open_rows.values())


def test_history_matches_brute_force(spark, sf001):
    expect = sorted((h["user_id"], h["valid_from"], h["valid_to"], h["city"], h["email"])
                    for h in brute_history(sf001))
    got = runs.users_history_snapshot(spark, sf001).collect()
    assert sorted((r["user_id"], r["valid_from"], r["valid_to"], r["city"], r["email"])
                  for r in got) == expect
    assert len({r["scd_id"] for r in got}) == len(got)
    assert all(r["updated_at"] == r["valid_from"] for r in got)


def test_as_of_and_integrity(spark, sf001):
    at = runs.USERS_AS_OF
    expect = {h["user_id"]: h["city"] for h in brute_history(sf001)
              if h["valid_from"] <= at and (h["valid_to"] is None or at < h["valid_to"])}
    got = runs.users_as_of(spark, sf001).collect()
    assert {r["user_id"]: r["city"] for r in got} == expect
    assert len(got) == len(expect)
    assert runs.snapshot_integrity_check(spark, sf001).count() == 0


def test_history_does_not_depend_on_session_time_zone(spark, sf0001):
    utc = Counter(tuple(r) for r in runs.users_history_snapshot(spark, sf0001).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = Counter(tuple(r) for r in runs.users_history_snapshot(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
