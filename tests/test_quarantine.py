"""Quarantine of faulty source rows: who goes, why, and that nothing else does."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from turnstile import runs
from turnstile.operators import quarantine
from turnstile.plans.models import ALL_MODELS
from turnstile.plans.staging import STAGED_MODELS, staged_schema
from turnstile.testing import duck_run


def _flag(spark, model, rows):
    fields = staged_schema(model).fieldNames()
    full = [tuple(row.get(f) for f in fields) for row in rows]
    flagged = quarantine.own_faults(spark.createDataFrame(full, staged_schema(model)), model)
    return flagged, {(r[0], tuple(sorted(r[quarantine.FAULTS]))) for r in flagged.collect()}


def test_faults_of_single_models(spark):
    good = {"category_id": 1, "category_group": "Shows", "category_name": "Musicals"}
    _, found = _flag(spark, "stg_categories", [
        good, good,                                              # an exact repeat counts once
        {**good, "category_id": 2}, {**good, "category_id": 2, "category_name": "Plays"},
        {**good, "category_id": 3, "category_group": "shows "},
        {**good, "category_id": None}, {**good, "category_id": None, "category_name": "x"}])
    assert found == {(1, ()), (2, ("category_id is not unique",)), (3, ("category_group is not accepted",)),
                     (None, ("category_id is missing",))}


def test_sales_go_with_what_they_refer_to(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    events = spark.createDataFrame([(7, 1, "Gala"), (8, 9, "Lost category"), (9, 1, None)],
                                   "event_id bigint, category_id smallint, event_name string")
    categories = spark.createDataFrame([(1,)], "category_id smallint")
    dates = spark.createDataFrame([(100,)], "date_id int")
    good = dict(sale_id=1, listing_id=1, seller_id=1, buyer_id=2, event_id=7, date_id=100, quantity_sold=1,
                price_paid=10, commission=1, sale_at=dt.datetime(2026, 1, 1))
    changes = [{}, {"buyer_id": 5}, {"event_id": 8}, {"event_id": 9}, {"date_id": None}, {"quantity_sold": 0},
               {"commission": None}, {"commission": 10}, {"price_paid": None}]
    rows = [{**good, **change, "sale_id": i} for i, change in enumerate(changes)]
    for row in rows:
        for name in ("price_paid", "commission"):
            row[name] = None if row[name] is None else Decimal(row[name])
    flagged, _ = _flag(spark, "stg_sales", rows)
    found = {r["sale_id"]: len(r[quarantine.FAULTS]) for r in
             quarantine.sale_faults(flagged, users, events, categories, dates).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 3}


KEPT_SALES = """
WITH u AS (SELECT userid, count(*) OVER (PARTITION BY userid) n, username, email FROM (SELECT DISTINCT * FROM members)),
ku AS (SELECT userid FROM u WHERE n = 1 AND email IS NOT NULL AND username IS NOT NULL),
c AS (SELECT catid, count(*) OVER (PARTITION BY catid) n, catgroup FROM (SELECT DISTINCT * FROM categories)),
kc AS (SELECT catid FROM c WHERE n = 1 AND catgroup IN ('Sports', 'Shows', 'Concerts')),
e AS (SELECT *, count(*) OVER (PARTITION BY eventid) n FROM (SELECT DISTINCT * FROM showings)),
ke AS (SELECT eventid FROM e WHERE n = 1 AND venueid IS NOT NULL AND eventname IS NOT NULL AND catid IN (SELECT catid FROM kc)),
s AS (SELECT *, count(*) OVER (PARTITION BY salesid) n FROM (SELECT DISTINCT * FROM ticket_sales))
SELECT count(*) FROM s WHERE n = 1 AND listid IS NOT NULL AND sellerid IN (SELECT userid FROM ku)
 AND buyerid IN (SELECT userid FROM ku) AND eventid IN (SELECT eventid FROM ke)
 AND dateid IN (SELECT dateid FROM calendar_days) AND qtysold > 0 AND pricepaid > 0 AND pricepaid - commission > 0
"""


def test_every_model_passes_its_checks_on_dirty_sources(spark, data_root):
    source_dir = f"{data_root}/sf0.01"
    report = {r["model"]: r for r in runs.quarantined_daily_refresh(spark, source_dir).collect()}
    assert set(report) == set(ALL_MODELS) and all(r["failed_checks"] == 0 for r in report.values())
    tables = ["ticket_sales", "members", "showings", "venues", "listings", "categories", "calendar_days"]
    for model, table in zip(("stg_sales", "stg_users", "stg_events", "stg_venues", "stg_listings", "stg_categories",
                             "stg_dates"), tables):
        _, [(rows,)] = duck_run(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})", source_dir, tables)
        assert report[model]["rows"] + report[model]["rows_quarantined"] == rows
    _, [(sales,)] = duck_run(KEPT_SALES, source_dir, tables)
    assert report["stg_sales"]["rows"] == report["fct_sales"]["rows"] == sales
    assert all(report[m]["rows_quarantined"] is None for m in ALL_MODELS if m not in STAGED_MODELS)


def test_rows_with_keys_of_their_own_are_not_shuffled(spark, shuffled_bytes):
    schema = staged_schema("stg_sales")
    sales = spark.range(5000).selectExpr(*[f"cast({'id' if f.name == 'sale_id' else 'null'} as {f.dataType.simpleString()}) {f.name}"
                                           for f in schema.fields])
    few = sales.where("sale_id < 10")
    flagged = quarantine.own_faults(sales.unionByName(few).unionByName(few.withColumn("quantity_sold", F.lit(2).cast("smallint"))),
                                    "stg_sales")
    assert shuffled_bytes(flagged) < 40 * 200
    assert flagged.count() == 5010 and flagged.where("array_contains(faults, 'sale_id is not unique')").count() == 20
