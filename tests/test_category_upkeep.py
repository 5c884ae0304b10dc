"""The category mart kept current by daily loads against building it anew."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from turnstile import runs
from turnstile.plans.category_upkeep import CategoryMart, arrived_fact, load_on_or_after
from turnstile.plans.marts import mart_sales_by_category
from turnstile.session import new_work_dir
from turnstile.sources.tables import SourceSet
from turnstile.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def upkeep(spark, odd_dir):
    sources = SourceSet.from_folder(spark, odd_dir)
    arrived = sources["sale_arrivals"].select(F.col("salesid").alias("sale_id"), "arrived_at")
    mart = CategoryMart(Warehouse(spark, new_work_dir(spark, "test-upkeep")))
    return sources, arrived, mart, lambda new: arrived_fact(sources, new)


def test_loads_apart_give_what_one_pass_gives(spark, odd_dir, upkeep):
    sources, arrived, mart, fact_of = upkeep
    first, last = arrived.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    middle = first + (last - first) / 2
    assert mart.load(arrived, fact_of, middle)
    entered = arrived.where(F.col("arrived_at") <= F.lit(str(mart.last_load())).cast("timestamp_ntz"))
    assert _rows(mart.mart()) == _rows(mart_sales_by_category(
        runs.fct_sales(spark, odd_dir).join(entered, "sale_id", "left_semi")))
    assert mart.load(arrived, fact_of, load_on_or_after(last))
    assert not mart.load(arrived, fact_of, load_on_or_after(last))
    assert _rows(mart.log()) == _rows(runs.category_mart_daily_upkeep(spark, odd_dir))
    assert _rows(mart.mart()) == _rows(mart_sales_by_category(
        runs.fct_sales(spark, odd_dir).join(arrived, "sale_id", "left_semi")))


def test_a_load_that_breaks_off_is_repeated_whole(upkeep, monkeypatch):
    sources, arrived, mart, fact_of = upkeep
    first, last = arrived.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    mart.load(arrived, fact_of, first + timedelta(days=200))
    before, logged = _rows(mart.mart()), _rows(mart.log())

    def fail(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "replace", fail)
        with pytest.raises(OSError):
            mart.load(arrived, fact_of, last)
    assert _rows(mart.mart()) == before and _rows(mart.log()) == logged
    mart.load(arrived, fact_of, last)
    keys = ["load_at", "sale_year", "sale_week", "category_group", "category_name"]
    assert mart.log().groupBy(*keys).count().where("count > 1").isEmpty()


def test_a_load_takes_what_arrived_by_its_time():
    assert load_on_or_after(datetime(2026, 3, 1, 6)) == datetime(2026, 3, 1, 6)
    assert load_on_or_after(datetime(2026, 3, 1, 6, 0, 1)) == datetime(2026, 3, 2, 6)
