"""Feed parsing and the checkpointed ingest stream, on files written by the tests.

The CSV contents below are made up for the tests.
"""

import calendar
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from turnstile.functions.columns import ts_literal
from turnstile.sources.schemas import FEED_HEADER
from turnstile.streaming.feed import (
    FeedIngest,
    file_outcomes,
    load_feed_batch,
    parse_lines,
    records_of,
    settle_files,
)

GOOD = "9000000001,2858,141,143,1,20260204,2,149.96,22.49,2026-02-04 16:22:07"


def _parse(spark, files):
    lines = [(name, at, 0, 1000 * i + n, line) for i, (name, at, text) in enumerate(files)
             for n, line in enumerate(text.split("\n"))]
    parsed = parse_lines(spark.createDataFrame(
        lines, "file_name string, arrived_at timestamp_ntz, part long, at long, line string"))
    settled = settle_files(parsed)
    return records_of(parsed, settled, rejected=False), file_outcomes(settled, ts_literal("2026-07-01 06:00:00"))


def test_parsing_rules(spark):
    at = dt.datetime(2026, 2, 4, 19)
    text = "\n".join([
        FEED_HEADER + "\r",
        GOOD + "\r",
        ' "9000000002" , "2024" ,218,117,37,20260204,1,22.19,,2026-02-04 18:59:05',
        "",
    ])
    accepted, outcome = _parse(spark, [("f1.csv", at, text)])
    rows = sorted(accepted.collect(), key=lambda r: r["sale_id"])
    assert [r["sale_id"] for r in rows] == [9000000001, 9000000002]
    assert rows[0]["price_paid"] == Decimal("149.96")
    assert rows[0]["sale_at"] == dt.datetime(2026, 2, 4, 16, 22, 7)
    assert rows[1]["listing_id"] == 2024 and rows[1]["commission"] is None
    o = outcome.first()
    assert (o["status"], o["rows_loaded"], o["rows_rejected"]) == ("loaded", 2, 0)


def test_a_bad_record_rejects_the_whole_file(spark):
    at = dt.datetime(2026, 2, 4, 19)
    bad_lines = [
        "9000000581,23756,359,1895,36,20260115,2,135.00",                         # missing fields
        GOOD + ",extra",                                                            # extra field
        "9000013072,12951,1151,2202,1274,20260615,two,231.93,34.79,2026-06-15 07:11:56",
        "9000013073,12951,1151,2202,1274,20260615,2,12345678.00,34.79,2026-06-15 07:11:56",
        "9000013074,12951,1151,2202,1274,20260615,2,231.93,34.79,2026-02-30 07:11:56",
        "9000013075,12951,1151,2202,1274,20260615,2,231.939,34.79,2026-06-15 07:11:56",
    ]
    files = [(f"bad{i}.csv", at, f"{FEED_HEADER}\n{GOOD}\n{line}") for i, line in enumerate(bad_lines)]
    files.append(("header-only.csv", at, FEED_HEADER))
    accepted, outcome = _parse(spark, files)
    assert accepted.count() == 0
    got = {r["file_name"]: (r["status"], r["rows_loaded"], r["rows_rejected"]) for r in outcome.collect()}
    assert all(got[f"bad{i}.csv"] == ("rejected", 0, 2) for i in range(len(bad_lines)))
    assert got["header-only.csv"] == ("loaded", 0, 0)


def _land(root, name, text, at):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    stamp = calendar.timegm(at.timetuple())
    os.utime(path, (stamp, stamp))


def test_stream_loads_each_name_once_and_survives_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    ingest = FeedIngest(spark, landing, str(tmp_path / "feed"), str(tmp_path / "loads"),
                        str(tmp_path / "checkpoint"))
    t1, t2, t3 = dt.datetime(2026, 2, 4, 19), dt.datetime(2026, 2, 5, 8), dt.datetime(2026, 2, 6, 8)
    a = "sales-feed/2026/02/04/a.csv"
    _land(landing, a, f"{FEED_HEADER}\n{GOOD}", t1)
    _land(landing, "sales-feed/2026/02/04/bad.csv", f"{FEED_HEADER}\n{GOOD},x", t1)
    ingest.run_available()
    ingest.run_available()  # a restart with nothing new adds nothing
    assert ingest.table().count() == 1
    _land(landing, a, FEED_HEADER, t2)  # same name again, other content: skipped
    _land(landing, "sales-feed/2026/02/04/a-resend.csv", f"{FEED_HEADER}\n{GOOD}", t3)
    ingest.run_available()
    rows = ingest.table().collect()
    assert sorted(r["file_name"] for r in rows) == sorted([a, "sales-feed/2026/02/04/a-resend.csv"])
    assert {r["loaded_at"] for r in rows} == {t1, t3}
    history = {(r["file_name"], r["arrived_at"]): r["status"] for r in ingest.load_history().collect()}
    assert history == {(a, t1): "loaded", ("sales-feed/2026/02/04/bad.csv", t1): "rejected",
                       (a, t2): "skipped", ("sales-feed/2026/02/04/a-resend.csv", t3): "loaded"}


def test_batch_load_stamps_the_given_time(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, "sales-feed/2026/02/04/a.csv", f"{FEED_HEADER}\n{GOOD}\n{GOOD}", dt.datetime(2026, 2, 4))
    now = dt.datetime(2026, 7, 1, 6)
    df = load_feed_batch(spark, landing, now, str(tmp_path))
    assert df.count() == 2
    assert df.select(F.collect_set("loaded_at")).first()[0] == [now]


def test_files_load_at_any_depth_and_every_arrival_is_reported(spark, tmp_path):
    landing = str(tmp_path / "landing")
    ingest = FeedIngest(spark, landing, str(tmp_path / "feed"), str(tmp_path / "loads"), str(tmp_path / "checkpoint"))
    names = ["sales-feed/a.csv", "sales-feed/2026/b.csv", "sales-feed/2026/02/04/c.csv"]
    times = [dt.datetime(2026, 2, day) for day in (4, 5, 6)]
    for name in names:
        _land(landing, name, f"{FEED_HEADER}\n{GOOD}", times[0])
    ingest.run_available()
    for at in times[1:]:  # one name lands three times
        _land(landing, names[0], FEED_HEADER, at)
        ingest.run_available()
    assert sorted(r["file_name"] for r in ingest.table().collect()) == sorted(names)
    history = sorted((r["file_name"], r["arrived_at"], r["status"]) for r in ingest.load_history().collect())
    assert history == sorted([(n, times[0], "loaded") for n in names] + [(names[0], at, "skipped") for at in times[1:]])
    assert load_feed_batch(spark, landing, times[0], str(tmp_path)).count() == 2


def test_outcomes_of_a_batch_of_small_files_are_stored_together(spark, tmp_path):
    landing, history = str(tmp_path / "landing"), tmp_path / "loads"
    for i in range(12):
        _land(landing, f"sales-feed/{i}.csv", f"{FEED_HEADER}\n{GOOD}", dt.datetime(2026, 2, 4))
    ingest = FeedIngest(spark, landing, str(tmp_path / "feed"), str(history), str(tmp_path / "checkpoint"))
    ingest.run_available()
    assert ingest.outcomes().where("status = 'loaded'").count() == 12
    assert len(list(history.glob("_batch=0/*.parquet"))) == 1


def test_a_large_file_splits_and_keeps_its_name_and_line_numbers(spark, tmp_path):
    # The landing path holds the prefix itself, and the names hold characters that URLs escape.
    landing = str(tmp_path / "sales-feed" / "x y")
    ingest = FeedIngest(spark, landing, str(tmp_path / "feed"), str(tmp_path / "loads"), str(tmp_path / "checkpoint"))
    first, later = dt.datetime(2026, 2, 4), dt.datetime(2026, 2, 5)
    good, bad, empty = "sales-feed/a b+c%20.csv", "sales-feed/bad é.csv", "sales-feed/nothing.csv"
    lines = [FEED_HEADER, *[GOOD] * 300, "", *[GOOD] * 300]
    _land(landing, good, "\n".join(lines), first)
    _land(landing, bad, "\n".join([*lines[:450], "oops\r", *lines[450:], GOOD + "0x"]), first)
    _land(landing, empty, "", first)
    splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        ingest.run_available()
        assert load_feed_batch(spark, landing, first, str(tmp_path)).count() == 600
        parts = spark.read.text(f"{landing}/sales-feed").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)
    assert parts > 10, "the files were read in several tasks"
    assert {(r["file_name"], r["count"]) for r in ingest.table().groupBy("file_name").count().collect()} == {(good, 600)}
    errors = sorted((r["file_name"], r["line_no"], r["reason"], r["record"]) for r in ingest.load_errors().collect())
    assert errors == [(bad, 451, "field count", "oops\r"), (bad, 604, "unparseable", GOOD + "0x")]
    _land(landing, good, FEED_HEADER, later)
    history = {(r["file_name"], r["arrived_at"], r["status"], r["rows_loaded"], r["rows_rejected"])
               for r in ingest.load_history().collect()}
    assert history == {(good, first, "loaded", 600, 0), (bad, first, "rejected", 0, 602),
                       (good, later, "skipped", 0, 0)}
