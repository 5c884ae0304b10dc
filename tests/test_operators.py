"""Incremental loads, type-2 history, checks, freshness and contracts on small rows."""

import datetime as dt
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators import contracts, quality
from turnstile.operators.freshness import freshness
from turnstile.operators.history import HistoryTable, as_of, integrity_violations, scd2_next
from turnstile.operators.incremental import IncrementalTable, lookback_batch, upsert
from turnstile.session import new_work_dir
from turnstile.sources.warehouse import FEW_ROWS, Warehouse, namespace_for

TS = dt.datetime


# ---- incremental -------------------------------------------------------------

def _events(spark, rows):
    return spark.createDataFrame(rows, "sale_id bigint, sale_at timestamp_ntz, v string")


def test_lookback_is_strict_and_skips_null_times(spark):
    target = _events(spark, [(1, TS(2026, 4, 13, 10), "a")])
    source = _events(spark, [(2, TS(2026, 4, 12, 10), "b"), (3, TS(2026, 4, 12, 10, 0, 1), "c"),
                             (4, None, "d")])
    assert [r["sale_id"] for r in lookback_batch(source, target).collect()] == [3]


def test_empty_target_takes_every_row(spark):
    target = _events(spark, [])
    source = _events(spark, [(2, TS(2020, 1, 1), "b"), (4, None, "d")])
    assert lookback_batch(source, target).count() == 2


def test_upsert_replaces_keys_and_is_idempotent(spark):
    target = _events(spark, [(1, TS(2026, 1, 1), "a"), (2, TS(2026, 1, 2), "old"),
                             (None, TS(2026, 1, 3), "nokey")])
    batch = _events(spark, [(2, TS(2026, 1, 2), "new"), (3, TS(2026, 1, 4), "c")])
    once = upsert(target, batch, "sale_id")
    twice = upsert(once, batch, "sale_id")
    expect = [(None, "nokey"), (1, "a"), (2, "new"), (3, "c")]
    for df in (once, twice):
        got = sorted(((r["sale_id"], r["v"]) for r in df.collect()), key=lambda x: (x[0] or 0))
        assert got == expect


def test_stored_table_adds_new_batch_columns(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-incremental"))
    table = IncrementalTable(wh, "t", "marts", "sale_id", "sale_at")
    table.replace(_events(spark, [(1, TS(2026, 1, 1), "a"), (2, TS(2026, 2, 1), "b")]))
    batch = spark.createDataFrame([(2, TS(2026, 2, 1), "run-2")],
                                  "sale_id bigint, sale_at timestamp_ntz, ingest_run string")
    out = table.load(batch)
    assert out.columns == ["sale_id", "sale_at", "v", "ingest_run"]
    rows = {r["sale_id"]: (r["v"], r["ingest_run"]) for r in out.collect()}
    assert rows == {1: ("a", None), 2: (None, "run-2")}

    # A later load without the added column keeps it and its values.
    again = IncrementalTable(wh, "t", "marts", "sale_id", "sale_at")
    out = again.load(_events(spark, [(3, TS(2026, 2, 3), "c")]))
    rows = {r["sale_id"]: (r["v"], r["ingest_run"]) for r in out.collect()}
    assert rows == {1: ("a", None), 2: (None, "run-2"), 3: ("c", None)}


def test_failed_writes_leave_the_stored_rows(spark):
    table = IncrementalTable(Warehouse(spark, new_work_dir(spark, "test-failure")), "t", "marts", "sale_id", "sale_at")
    table.replace(_events(spark, [(1, TS(2026, 1, 1), "jan"), (2, TS(2026, 2, 1), "feb"), (3, None, "no time")]))

    def rows():
        return sorted((r["sale_id"], r["v"]) for r in table.read().collect())
    before, reader = rows(), table.read()
    broken = _events(spark, [(1, TS(2026, 1, 2), "new"), (5, TS(2026, 2, 2), "new")]).withColumn(
        "v", F.when(F.col("sale_id") == 5, F.raise_error(F.lit("broken off"))).otherwise(F.col("v")))
    for write in (table.replace, table.load, lambda rows: table.replace_months(rows, {202601, 202602}),
                  lambda rows: table.load(rows.withColumn("added", F.lit(1)))):
        with pytest.raises(Exception, match="broken off"):
            write(broken)
        assert rows() == before
    table.load(_events(spark, [(2, TS(2026, 2, 3), "newer")]))
    assert rows() == [(1, "jan"), (2, "newer"), (3, "no time")]
    assert len(reader.collect()) == 3, "rows read before a load stay readable"
    table.replace_months(_events(spark, []), {202601, None})
    assert rows() == [(2, "newer")]


def test_many_rows_are_stored_by_month_without_a_shuffle(spark):
    warehouse = Warehouse(spark, new_work_dir(spark, "no-shuffle"))
    rows = spark.range(0, FEW_ROWS + 1, 1, 4).selectExpr("id", "id % 3 as _month")
    spark.sparkContext.setJobGroup("no-shuffle", "partitioned write")
    try:
        stored = warehouse.replace(rows, "t", "x", partition_by="_month")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    last = max(tracker.getJobIdsForGroup("no-shuffle"))  # the write, after the count of rows
    assert len(tracker.getJobInfo(last).stageIds) == 1
    assert stored.where("id % 3 = _month").distinct().count() == FEW_ROWS + 1


def test_daily_load_skips_files_and_reads_the_newest_month_for_its_cutoff(spark):
    table = IncrementalTable(Warehouse(spark, new_work_dir(spark, "test-prune")), "t", "marts", "sale_id", "sale_at")
    table.replace(_events(spark, [(i, TS(2026, 1 + i // 10, 1 + i % 10), "x") for i in range(50)]))
    assert table.cutoff(timedelta(days=1)).cutoff == TS(2026, 5, 9)
    stored = set(table.read().inputFiles())
    table.load(_events(spark, [(49, TS(2026, 5, 10), "y")]))
    kept = stored & set(table.read().inputFiles())
    assert len(kept) == len(stored) - 1, "only the files of one month are written anew"


def test_stored_table_rewrites_a_month_that_empties(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-incremental"))
    table = IncrementalTable(wh, "t", "marts", "sale_id", "sale_at")
    table.replace(_events(spark, [(1, TS(2026, 1, 1), "jan"), (2, TS(2026, 2, 1), "feb")]))
    # The batch moves sale 1 to March, so January becomes empty.
    out = table.load(_events(spark, [(1, TS(2026, 3, 1), "mar")]))
    assert sorted((r["sale_id"], r["v"]) for r in out.collect()) == [(1, "mar"), (2, "feb")]


# ---- history -------------------------------------------------------------------

USERS = "user_id bigint, city string, email string, likes_sports boolean"
TRACKED = ["city", "likes_sports"]


def _users(spark, rows):
    return spark.createDataFrame(rows, USERS)


def test_scd2_cases(spark):
    t1, t2 = TS(2026, 3, 1, 6), TS(2026, 4, 1, 6)
    first = _users(spark, [(1, "Leeds", "a@x", None), (2, "York", "b@x", True),
                           (3, "Hull", "c@x", False), (4, "Bath", "d@x", True),
                           (4, "Bath", "d@x", True)])
    h1 = scd2_next(None, first, "user_id", TRACKED, t1)
    assert h1.count() == 4
    second = _users(spark, [(1, "Leeds", "a@x", True),    # flag NULL -> true
                            (2, "Ripon", "b@x", True),    # city changes
                            (3, "Hull", "new@x", False),  # only untracked changes
                            (5, "Wells", "e@x", None)])   # new; user 4 disappears
    h2 = scd2_next(h1, second, "user_id", TRACKED, t2)
    rows = sorted((r["user_id"], r["valid_from"], r["valid_to"], r["email"]) for r in h2.collect())
    assert rows == [
        (1, t1, t2, "a@x"), (1, t2, None, "a@x"),
        (2, t1, t2, "b@x"), (2, t2, None, "b@x"),
        (3, t1, None, "c@x"),
        (4, t1, None, "d@x"),
        (5, t2, None, "e@x"),
    ]
    assert integrity_violations(h2, "user_id").count() == 0
    view = {r["user_id"]: r["city"] for r in as_of(h2, TS(2026, 3, 15), ["user_id", "city"]).collect()}
    assert view == {1: "Leeds", 2: "York", 3: "Hull", 4: "Bath"}


def test_stored_history_rerun_changes_nothing(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-history"))
    schema = _users(spark, []).schema
    hist = HistoryTable(wh, "users_snapshot", "snapshots", schema, "user_id", TRACKED)
    t1, t2 = TS(2026, 3, 1, 6), TS(2026, 4, 1, 6)
    hist.apply(_users(spark, [(1, "Leeds", "a", True)]), t1)
    src2 = _users(spark, [(1, "York", "a", True)])
    hist.apply(src2, t2)
    before = sorted(tuple(r) for r in hist.read().collect())
    hist.apply(src2, t2)
    assert sorted(tuple(r) for r in hist.read().collect()) == before
    assert len(before) == 2


def test_integrity_counts_open_versions_overlaps_and_bad_intervals(spark):
    rows = [(1, TS(2026, 1, 1), None), (1, TS(2026, 2, 1), None),          # two open, overlap
            (2, TS(2026, 1, 1), TS(2026, 2, 1)), (2, TS(2026, 2, 1), None),  # fine
            (3, TS(2026, 3, 1), TS(2026, 2, 1)), (3, TS(2026, 3, 1), None)]  # bad interval
    h = spark.createDataFrame(rows, "user_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r["user_id"]: (r["open_versions"], r["overlaps"], r["bad_intervals"])
           for r in integrity_violations(h, "user_id").collect()}
    assert got == {1: (2, 1, 0), 3: (1, 0, 1)}


# ---- checks ------------------------------------------------------------------------

def test_row_checks_on_nulls_and_commission_equal_to_price(spark):
    fact = spark.createDataFrame(
        [(1, Decimal("10.00"), Decimal("10.00"), Decimal("0.00")),
         (2, None, Decimal("1.00"), None), (3, None, Decimal("1.00"), None)],
        "sale_id bigint, price_paid decimal(8,2), commission decimal(8,2), net_revenue decimal(9,2)")
    assert quality.check_not_null(fact, "price_paid").count() == 2
    assert quality.check_unique(fact, "price_paid").count() == 0
    assert quality.check_accepted_values(fact, "price_paid", ["10.00"]).count() == 0
    assert quality.check_is_positive(fact, "price_paid").count() == 0
    assert quality.check_is_positive(fact, "net_revenue").count() == 1
    assert quality.check_commission_below_price(fact).count() == 1
    assert quality.check_non_negative_revenue(fact).count() == 0


def test_accepted_values_are_exact(spark):
    df = spark.createDataFrame([("Shows",), ("shows ",), ("Festivals",), (None,)], "g string")
    got = {r["g"]: r["occurrences"] for r in
           quality.check_accepted_values(df, "g", ["Sports", "Shows", "Concerts"]).collect()}
    assert got == {"shows ": 1, "Festivals": 1}


def test_relationships_find_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "sale_id bigint, buyer_id bigint")
    parent = spark.createDataFrame([(10,), (10,)], "user_id bigint")
    got = [r["sale_id"] for r in quality.check_relationships(child, "buyer_id", parent, "user_id").collect()]
    assert got == [2]


def test_report_counts_and_status(spark):
    m = spark.createDataFrame([(1, None), (1, 2)], "user_id bigint, total bigint")
    checks = [quality.Check("m", "not_null", "total"), quality.Check("m", "unique", "user_id")]
    got = {r["check_name"]: (r["failures"], r["status"])
           for r in quality.quality_report({"m": m}, checks).collect()}
    assert got == {"not_null": (1, "fail"), "unique": (1, "fail")}


def test_warehouse_has_86_checks():
    checks = quality.warehouse_checks()
    assert len(checks) == 86
    kinds = [c.kind for c in checks]
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("accepted_values"),
            kinds.count("relationships"), kinds.count("is_positive"),
            kinds.count("singular")) == (55, 14, 5, 2, 8, 2)


@pytest.mark.parametrize("age,status", [(dt.timedelta(hours=25), "pass"),
                                        (dt.timedelta(hours=25, seconds=1), "warn"),
                                        (dt.timedelta(hours=48), "warn"),
                                        (dt.timedelta(hours=48, seconds=1), "error")])
def test_freshness_limits(spark, age, status):
    now = TS(2026, 7, 1, 6)
    df = spark.createDataFrame([(now - age,)], "t timestamp_ntz")
    row = freshness(df, "t", now).first()
    assert row["status"] == status
    assert row["age_hours"] == pytest.approx(age.total_seconds() / 3600)


def test_freshness_of_empty_table_is_error(spark):
    df = spark.createDataFrame([], "t timestamp_ntz")
    assert freshness(df, "t", TS(2026, 7, 1)).first()["status"] == "error"


# ---- contracts ----------------------------------------------------------------------

def test_contract_refuses_missing_extra_mistyped_and_null_key(spark):
    contract = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    good = spark.createDataFrame([("a", 1)], "k string, n bigint")
    assert contracts.enforce_contract(good, "x", contract, ["k"]).columns == ["k", "n"]
    for bad in [spark.createDataFrame([("a",)], "k string"),
                spark.createDataFrame([("a", 1, 2)], "k string, n bigint, extra int"),
                spark.createDataFrame([("a", 1)], "k string, n int"),
                spark.createDataFrame([(None, 1)], "k string, n bigint")]:
        with pytest.raises(contracts.ContractViolation):
            contracts.enforce_contract(bad, "x", contract, ["k"])
    report = contracts.schema_differences(
        spark.createDataFrame([("a", 1, 2)], "k string, n int, extra int").schema, contract)
    assert report == [("k", "string", "ok"), ("n", "bigint", "mistyped"), ("extra", None, "extra")]


def test_namespaces():
    assert namespace_for(None, 9) == "public"
    assert namespace_for(" marts ", 9) == "ci_pr_9_marts"
    assert namespace_for(" marts ") == "marts"
