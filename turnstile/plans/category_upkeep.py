"""Keeping the category mart current through daily loads without reading the whole fact.

Every measure of the mart can be continued from its former value: sums and counts add
up, the average is a sum over a count, and all rows of a sale arrive together, so no
later load counts the sale again. A load therefore aggregates only the sales that
arrived since the last one, adds them to the stored totals, and logs each mart row
that appears or changes. Several loads that are due are caught up with in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_literal
from turnstile.plans.marts import CATEGORY_KEYS
from turnstile.plans.models import LazyModels
from turnstile.plans.staging import stage
from turnstile.sources.tables import SourceSet
from turnstile.sources.warehouse import Warehouse

LOAD_TIME = time(6)
TOTALS = ["total_sales", "total_tickets_sold", "gross_revenue", "total_commission", "net_revenue", "_priced"]
MEASURES = [*TOTALS[:-1], "avg_sale_value"]
_DAY_ONE = date(1970, 1, 1)


def load_day(arrived_at: str = "arrived_at"):
    """The day whose load is the first at or after a time."""
    shifted = F.col(arrived_at) - F.expr(f"interval {LOAD_TIME.hour} hours")
    day = shifted.cast("date")
    return F.when(shifted > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def load_on_or_after(arrived_at: datetime) -> datetime:
    """The first load at or after a time."""
    same_day = datetime.combine(arrived_at.date(), LOAD_TIME)
    return same_day if arrived_at <= same_day else same_day + timedelta(days=1)


def arrived_fact(sources: SourceSet, arrivals: DataFrame) -> DataFrame:
    """The fact rows of newly arrived sales.

    Sale ids rise with arrival, so their range keeps the scan to the newest sales.
    """
    first, last = arrivals.agg(F.min("sale_id"), F.max("sale_id")).first()
    sales = stage(sources, "stg_sales").where(F.col("sale_id").between(F.lit(first), F.lit(last)))
    return LazyModels(sources, {"stg_sales": sales})["fct_sales"]


def _as_mart(totals: DataFrame) -> DataFrame:
    average = F.col("gross_revenue") / F.when(F.col("_priced") > 0, F.col("_priced")).cast("decimal(20,0)")
    return totals.withColumn("avg_sale_value", average.cast("decimal(12,6)"))


@dataclass
class CategoryMart:
    """The stored mart, and the log of how it came to be.

    The totals' pointer notes the last load, and switches readers to a finished load at
    once. The log's rows go first, into a partition named after the load that
    the run started from: a run that broke off is repeated from the same totals and replaces
    what it had logged. Readers of the log see only loads that the totals include.
    """

    warehouse: Warehouse
    namespace: str = "marts"
    name: str = "category_mart"

    def last_load(self) -> datetime | None:
        version = self.warehouse.version(self.name, self.namespace)
        return version and datetime.combine(_DAY_ONE + timedelta(days=version.notes["last_load"]), LOAD_TIME)

    def mart(self) -> DataFrame:
        """The mart as it stands after the last load."""
        return _as_mart(self.warehouse.read(self.name, self.namespace)).select(*CATEGORY_KEYS, *MEASURES)

    def log(self) -> DataFrame:
        """Each mart row that appeared or changed, with the time of the load that did it."""
        return (self.warehouse.read(f"{self.name}_log", self.namespace)
                .where(F.col("load_at") <= ts_literal(self.last_load())).select("load_at", *CATEGORY_KEYS, *MEASURES))

    def load(self, arrivals: DataFrame, fact_of: Callable[[DataFrame], DataFrame], until: datetime) -> bool:
        """Run all loads that are due up to ``until``; returns whether there were any.

        ``arrivals`` has one row for each sale, with ``sale_id`` and ``arrived_at``. ``fact_of`` is given
        those that are new and returns their fact rows, which are all that is read.
        """
        last = self.last_load()
        until = datetime.combine((until - timedelta(hours=LOAD_TIME.hour)).date(), LOAD_TIME)  # the last load by then
        if last and until <= last:
            return False
        new = arrivals.where(F.col("arrived_at") <= ts_literal(until))
        if last:
            new = new.where(F.col("arrived_at") > ts_literal(last))
        added = (fact_of(new).join(new.select("sale_id", load_day().alias("_day")), "sale_id")
                 .groupBy("_day", *CATEGORY_KEYS)
                 .agg(F.count_distinct("sale_id").alias("total_sales"), F.sum("quantity_sold").alias("total_tickets_sold"),
                      F.sum("price_paid").alias("gross_revenue"), F.sum("commission").alias("total_commission"),
                      F.sum("net_revenue").alias("net_revenue"), F.count("price_paid").alias("_priced")))
        if last:  # the stored totals come before all new loads
            added = added.unionByName(self.warehouse.read(self.name, self.namespace).withColumn("_day", F.lit(None).cast("date")))
        group = Window.partitionBy(*CATEGORY_KEYS).orderBy("_day")  # NULL first
        types = dict(added.dtypes)
        running = self.warehouse.stage(_as_mart(added.select(
            "_day", *CATEGORY_KEYS, *[F.sum(c).over(group).cast(types[c]).alias(c) for c in TOTALS],
            F.lead(F.lit(True)).over(group).isNull().alias("_newest"))), self.name, self.namespace)
        same = F.lag(F.lit(True)).over(group).isNotNull()
        for measure in MEASURES:
            same &= F.col(measure).eqNullSafe(F.lag(measure).over(group))
        changed = (running.withColumn("_same", same).where("_day is not null and not _same")
                   .select((F.col("_day").cast("timestamp_ntz") + F.expr(f"interval {LOAD_TIME.hour} hours")).alias("load_at"),
                           *CATEGORY_KEYS, *MEASURES, F.lit((last.date() - _DAY_ONE).days if last else -1).alias("after_load")))
        self.warehouse.replace_partitions(changed, f"{self.name}_log", self.namespace, "after_load")
        self.warehouse.replace(running.where("_newest").select(*CATEGORY_KEYS, *TOTALS), self.name, self.namespace,
                               notes={"last_load": (until.date() - _DAY_ONE).days})
        return True
