"""Warehouse jobs: build layers in order, check each model before its dependants,
load the fact incrementally or in full, and keep the user history.

A job holds a ``SourceSet`` (where the raw sources are) and a ``Warehouse``
(where models are written). A built model is written as a table and read back, so
each downstream model and check reads the stored result instead of recomputing
the plan that made it. Models that no run has built are plans over the sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.contracts import ContractViolation, enforce_contract
from turnstile.operators.history import HistoryTable
from turnstile.operators.incremental import IncrementalTable
from turnstile.operators.quality import checks_for, count_failures, with_status
from turnstile.operators.quarantine import flag_sources, kept, set_aside
from turnstile.operators.reconcile import row_differences
from turnstile.plans.marts import mart_sales_by_category
from turnstile.plans.models import (
    ALL_MODELS,
    INPUTS,
    INTERMEDIATE_MODELS,
    LAYER_OF,
    MART_MODELS,
    LazyModels,
    build,
)
from turnstile.plans.staging import STAGED_MODELS, register_staging_views, stage, stage_feed, staged_schema
from turnstile.sources.schemas import CONTRACTS
from turnstile.sources.tables import SourceSet
from turnstile.streaming.feed import FeedIngest
from turnstile.sources.warehouse import DEFAULT_NAMESPACE, Warehouse, namespace_for

SNAPSHOT_KEY = "user_id"
# Columns whose change opens a new user version: interests and location.
SNAPSHOT_TRACKED = ["likes_sports", "likes_concerts", "likes_theatre", "likes_broadway",
                    "likes_musicals", "city", "state"]
SNAPSHOT_NAMESPACE = "snapshots"
QUARANTINE_NAMESPACE = "quarantine"

RUN_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
    T.StructField("status", T.StringType()),
])


@dataclass
class WarehouseJob:
    """One warehouse build: sources in, models written to namespaces, checks run."""

    spark: SparkSession
    sources: SourceSet
    warehouse: Warehouse
    pr: int | str | None = None
    default_namespace: str = DEFAULT_NAMESPACE
    lookback: timedelta = timedelta(days=1)
    # Rows to build staged models from, in place of their sources.
    staged: dict[str, DataFrame] = field(default_factory=dict)
    built: dict[str, DataFrame] = field(default_factory=dict)

    # ---- places ------------------------------------------------------------
    def namespace(self, model: str) -> str:
        """Where a model is written; the snapshot always goes to its own namespace."""
        if model == "users_snapshot":
            return SNAPSHOT_NAMESPACE
        return namespace_for(LAYER_OF[model], self.pr, self.default_namespace)

    def fact_table(self) -> IncrementalTable:
        return IncrementalTable(self.warehouse, "fct_sales", self.namespace("fct_sales"),
                                key="sale_id", ts="sale_at")

    def history(self) -> HistoryTable:
        return HistoryTable(self.warehouse, "users_snapshot", self.namespace("users_snapshot"),
                            staged_schema("stg_users"), SNAPSHOT_KEY, SNAPSHOT_TRACKED)

    def read_model(self, model: str) -> DataFrame:
        if model in self.built:
            return self.built[model]
        if model in STAGED_MODELS:
            return stage(self.sources, model)
        if model == "fct_sales":
            return self.fact_table().read()
        return self.warehouse.read(model, self.namespace(model))

    # ---- building one model ------------------------------------------------
    def build_model(self, model: str, snapshot_ts: datetime | None = None) -> DataFrame:
        """Build, contract-check and store one model from its inputs; return it read back."""
        if model in STAGED_MODELS:
            df = self.staged[model] if model in self.staged else stage(self.sources, model)
            df = self.warehouse.replace(df, model, self.namespace(model))
        elif model == "users_snapshot":
            history = self.history()
            history.apply(self.read_model("stg_users"), snapshot_ts)
            df = history.read()
        else:
            df = build(model, {d: self.read_model(d) for d in INPUTS[model]})
            if model in CONTRACTS:
                df = enforce_contract(df, model)
            if model == "fct_sales":
                df = self.fact_table().replace(df)
            else:
                df = self.warehouse.replace(df, model, self.namespace(model))
        self.built[model] = df
        return df

    def check_models(self, models: list[str]) -> DataFrame:
        """The report rows of every check on ``models`` (see ``quality_report``)."""
        checks = checks_for(models)
        if not checks:
            return with_status(self.spark.createDataFrame(
                [], "model string, check_name string, column_name string, failures bigint"))
        avail = _ModelLookup(self)
        return with_status(count_failures(avail, checks))

    # ---- whole runs ----------------------------------------------------------
    def refresh(self, models: list[str] | None = None, snapshot_ts: datetime | None = None,
                gate: bool = True, full_refresh: bool = True) -> DataFrame:
        """Build models in dependency order, checking each right after its write.

        With ``gate``, a model is built only if every model it reads was built
        and failed no check; otherwise it is reported as skipped. With
        ``full_refresh=False`` and a fact already stored, the fact is loaded
        incrementally instead of rebuilt. Returns one row per model:
        (model, rows, failed_checks, status).
        """
        results: list[tuple[str, int | None, int | None, str]] = []
        passed: set[str] = set()
        for model in models or ALL_MODELS:
            if gate and any(d not in passed for d in INPUTS[model]):
                results.append((model, None, None, "skipped"))
                continue
            try:
                if model == "fct_sales" and not full_refresh and self.warehouse.exists(
                        "fct_sales", self.namespace("fct_sales")):
                    df = self._load_newest(build(model, {"int_sales_enriched": self.read_model("int_sales_enriched")}))
                else:
                    df = self.build_model(model, snapshot_ts)
            except ContractViolation:
                results.append((model, None, 1, "fail"))
                continue
            rows = df.count()
            report = self.check_models([model])
            failed = report.where(F.col("status") == "fail").count()
            if failed == 0:
                passed.add(model)
            results.append((model, rows, failed, "pass" if failed == 0 else "fail"))
        return self.spark.createDataFrame(results, RUN_SCHEMA)

    def quarantined_refresh(self, snapshot_ts: datetime | None = None) -> DataFrame:
        """As ``refresh``, but from the source rows that break no check.

        The other rows go to tables of the same names in the namespace "quarantine", each with
        its faults. Returns (model, rows, rows_quarantined, failed_checks, status);
        ``rows_quarantined`` is NULL for models that aren't staged.
        """
        def store(df: DataFrame, model: str) -> DataFrame:
            return self.warehouse.stage(df, model, QUARANTINE_NAMESPACE)
        flagged = flag_sources({m: stage(self.sources, m) for m in STAGED_MODELS}, store)
        aside = []
        for model, rows in flagged.items():
            self.staged[model] = kept(rows)
            aside.append((model, self.warehouse.replace(set_aside(rows), model, QUARANTINE_NAMESPACE).count()))
        report = self.refresh(snapshot_ts=snapshot_ts)
        counts = self.spark.createDataFrame(aside, "model string, rows_quarantined bigint")
        return report.join(counts, "model", "left").select("model", "rows", "rows_quarantined", "failed_checks", "status")

    # ---- the fact ------------------------------------------------------------
    def fact_source(self) -> DataFrame:
        """The fact as built from all current sources (not yet stored)."""
        lazy = LazyModels(self.sources)
        return build("fct_sales", {"int_sales_enriched": lazy["int_sales_enriched"]})

    def load_fact_incremental(self, source_fact: DataFrame | None = None) -> DataFrame:
        """Incremental run of the fact, then a rebuild of its dependent mart.

        Takes source fact rows strictly after the stored maximum ``sale_at``
        minus the lookback, replaces those sale ids and inserts the batch. The
        batch is checked against the fact contract before anything is written.
        """
        fact = self._load_newest(source_fact if source_fact is not None else self.fact_source())
        self.build_model("mart_sales_by_category")
        return fact

    def _load_newest(self, source_fact: DataFrame) -> DataFrame:
        """Put the source fact rows after the cutoff into the stored fact."""
        table = self.fact_table()
        batch = source_fact.where(table.cutoff(self.lookback).batch_filter("sale_at"))
        self.built["fct_sales"] = table.load(enforce_contract(batch, "fct_sales"))
        return self.built["fct_sales"]

    def repeatable_fact_load(self, run: str, full_refresh: bool = False) -> None:
        """Load the fact and rebuild its mart as a named run that may be repeated until it succeeds.

        A table that this run has already written is left alone, so a repetition does only
        what is missing. Until a table's write is complete, readers see its former version.
        """
        self.warehouse = replace(self.warehouse, run=run)
        if self._written_by(run, "fct_sales"):
            self.built["fct_sales"] = self.fact_table().read()
        elif full_refresh:
            self._replace_fact()
        else:
            self._load_newest(self.fact_source())
        if not self._written_by(run, "mart_sales_by_category"):
            self.build_model("mart_sales_by_category")

    def load_feed(self, feed: FeedIngest) -> DataFrame:
        """Put the sales of newly loaded feed files into the stored fact and rebuild its mart.

        The fact notes the last feed batch that it holds, in the same step as the rows, so
        each file is taken once, whenever a run breaks off. Without new files nothing
        is written. Feed sales replace the stored rows of their sale ids.
        """
        table, newest = self.fact_table(), feed.newest_batch()
        taken = self.warehouse.version("fct_sales", self.namespace("fct_sales")).notes.get("feed_batch", -1)
        if newest > taken:
            dates = self.read_model("stg_dates")
            sales = stage_feed(feed.sales_changed_after(taken), dates)
            models = {m: self.read_model(m) for m in INPUTS["int_sales_enriched"]} | {"stg_sales": sales}
            rows = build("fct_sales", {"int_sales_enriched": build("int_sales_enriched", models)})
            table.load(enforce_contract(rows, "fct_sales"), notes={"feed_batch": newest})
        self.built["fct_sales"] = table.read()
        version = self.warehouse.version("fct_sales", self.namespace("fct_sales")).number
        mart = "mart_sales_by_category"
        stored_mart = self.warehouse.version(mart, self.namespace(mart))
        if stored_mart is None or stored_mart.notes.get("fct_sales") != version:
            self.built[mart] = self.warehouse.replace(mart_sales_by_category(self.built["fct_sales"]), mart,
                                                      self.namespace(mart), notes={"fct_sales": version})
        return self.built["fct_sales"]

    def _written_by(self, run: str, model: str) -> bool:
        version = self.warehouse.version(model, self.namespace(model))
        return version is not None and version.run == run

    def _replace_fact(self) -> DataFrame:
        self.built["fct_sales"] = self.fact_table().replace(enforce_contract(self.fact_source(), "fct_sales"))
        return self.built["fct_sales"]

    def full_refresh_fact(self) -> DataFrame:
        """Backfill: rebuild the fact from all sources, replace it, rebuild its mart."""
        fact = self._replace_fact()
        self.build_model("mart_sales_by_category")
        return fact

    def repair_fact_months(self, full: DataFrame) -> DataFrame:
        """Rewrite only the months in which the stored fact departs from ``full``.

        ``full`` is the fact as its sources give it now, stored elsewhere. Returns a row
        for each month (NULL: no sale time) with its rows before and after and
        whether it was rewritten. The mart that reads the fact is rebuilt.
        """
        table = self.fact_table()
        month = F.trunc("sale_at", "month").alias("month")
        found = row_differences(table.read(), full, month, "rows_before", "rows_after", only_changed=False)
        # One row for each month.
        report = self.warehouse.replace(found.withColumnRenamed("changed", "rewritten"), "fct_sales_repair",
                                        self.namespace("fct_sales"))
        stale = {None if r["month"] is None else r["month"].year * 100 + r["month"].month
                 for r in report.where("rewritten").collect()}
        if stale:
            self.built["fct_sales"] = table.replace_months(full, stale)
        self.build_model("mart_sales_by_category")
        return report.select("month", "rows_before", "rows_after", "rewritten")


class _ModelLookup(Mapping[str, DataFrame]):
    """Models for checks: stored results when built, else plans over the sources."""

    def __init__(self, job: WarehouseJob):
        self.job = job
        self.lazy = LazyModels(job.sources)

    def __getitem__(self, model: str) -> DataFrame:
        if model in self.job.built:
            return self.job.built[model]
        return self.lazy[model]

    def __iter__(self):
        return iter(ALL_MODELS)

    def __len__(self) -> int:
        return len(ALL_MODELS)


def materialize(job: WarehouseJob, models: list[str]) -> Mapping[str, DataFrame]:
    """Build and store ``models`` without gating; return a lookup of all models."""
    for m in models:
        job.build_model(m)
    return _ModelLookup(job)


def staging_layer_build(job: WarehouseJob) -> DataFrame:
    """Expose the seven staged views over their sources, then run the staging checks."""
    register_staging_views(job.spark, job.sources)
    for m in STAGED_MODELS:
        job.built[m] = job.spark.table(m)
    return job.check_models(STAGED_MODELS)


def intermediate_layer_build(job: WarehouseJob) -> DataFrame:
    """Write both intermediate tables from the staged sources, then run their checks."""
    for m in INTERMEDIATE_MODELS:
        job.build_model(m)
    return job.check_models(INTERMEDIATE_MODELS)


def marts_layer_build(job: WarehouseJob) -> DataFrame:
    """Build the fact, dimension and marts from the stored intermediate tables.

    Reads the intermediate tables from the warehouse; nothing upstream is rebuilt.
    Returns (model, rows) per mart model.
    """
    for m in INTERMEDIATE_MODELS:
        job.built[m] = job.warehouse.read(m, job.namespace(m))
    rows = []
    for m in MART_MODELS:
        rows.append((m, job.build_model(m).count()))
    return job.spark.createDataFrame(rows, "model string, rows bigint")


def pr_isolated_build(job: WarehouseJob, snapshot_ts: datetime) -> DataFrame:
    """Build every model into the pull request's own namespaces; (model, namespace) rows."""
    for m in ALL_MODELS:
        job.build_model(m, snapshot_ts)
    return job.spark.createDataFrame([(m, job.namespace(m)) for m in ALL_MODELS],
                                     "model string, namespace string")
