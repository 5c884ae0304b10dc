"""Incremental loads: lookback batch selection, keyed upsert, new-column evolution,
and a stored table that applies them month by month.

Semantics of one load:

1. cutoff = max(target.ts) - lookback; an empty target is a first run and
   takes every source row (NULL timestamps included).
2. batch = source rows with ts strictly after the cutoff (NULL ts never).
3. target rows whose non-NULL key occurs in the batch are deleted, then the
   whole batch is inserted, repeated keys included. Deletes in the source do
   not propagate, and re-running the same load changes nothing.
4. batch columns the target lacks are added (NULL on old rows); target
   columns the batch lacks are kept (NULL on new rows).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import ts_literal
from turnstile.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Cutoff:
    """Result of inspecting the target: whether it is empty, and the cutoff."""

    target_empty: bool
    cutoff: datetime | None

    def batch_filter(self, ts: str) -> Column:
        if self.target_empty:
            return F.lit(True)
        if self.cutoff is None:  # rows exist but none has a timestamp: nothing is newer
            return F.lit(False)
        return F.col(ts) > ts_literal(self.cutoff)


def lookback_cutoff(target: DataFrame, ts: str = "sale_at",
                    lookback: timedelta = timedelta(days=1)) -> Cutoff:
    """One small aggregate over the target's timestamp column.

    The cutoff comes back as a literal so the batch filter reaches the source
    scan (Parquet row-group skipping) instead of running as a join.
    """
    row = target.agg(F.count(F.lit(1)).alias("n"), F.max(ts).alias("m")).first()
    if row["n"] == 0:
        return Cutoff(True, None)
    return Cutoff(False, None if row["m"] is None else row["m"] - lookback)


def lookback_batch(source: DataFrame, target: DataFrame, ts: str = "sale_at",
                   lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """Source rows strictly later than ``max(target.ts) - lookback``."""
    return source.where(lookback_cutoff(target, ts, lookback).batch_filter(ts))


def _union_evolving(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union by name; the result has the old columns in order, then new ones."""
    extra = [c for c in new.columns if c not in old.columns]
    return old.unionByName(new, allowMissingColumns=True).select(*old.columns, *extra)


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch.

    The batch keys are reduced to distinct values before the anti join, so a
    repeated key cannot multiply work. NULL keys never match.
    """
    keys = batch.where(F.col(key).isNotNull()).select(F.col(key).alias("_batch_key")).distinct()
    kept = target.join(keys, F.col(key) == F.col("_batch_key"), "left_anti")
    return _union_evolving(kept, batch)


def append_new_columns(target_schema: T.StructType, batch: DataFrame) -> list[str]:
    """Names of batch columns the target does not have yet, in batch order."""
    have = set(target_schema.fieldNames())
    return [c for c in batch.columns if c not in have]


def month_key(ts: str) -> Column:
    """Partition value for a timestamp: yyyymm as an integer (NULL for NULL)."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


class IncrementalTable:
    """A keyed table stored by month of its timestamp and loaded incrementally.

    ``load`` writes only the months that hold batch rows or older versions of batch
    keys; the other months keep their files, also when the batch adds columns. A load
    that fails leaves the table as it was.
    """

    PARTITION = "_month"

    def __init__(self, warehouse: Warehouse, name: str, namespace: str, key: str, ts: str):
        self.warehouse = warehouse
        self.name = name
        self.namespace = namespace
        self.key = key
        self.ts = ts

    def read_stored(self) -> DataFrame:
        """Stored rows including the partition column."""
        return self.warehouse.read(self.name, self.namespace)

    def read(self) -> DataFrame:
        return self.read_stored().drop(self.PARTITION)

    def replace(self, df: DataFrame) -> DataFrame:
        """Full refresh: replace every row (the backfill path)."""
        self.warehouse.replace(df.withColumn(self.PARTITION, month_key(self.ts)),
                               self.name, self.namespace, partition_by=self.PARTITION)
        return self.read()

    def cutoff(self, lookback: timedelta) -> Cutoff:
        """As ``lookback_cutoff`` of the stored rows, but only the newest month is read."""
        months = self.warehouse.version(self.name, self.namespace).values()
        known = [int(m) for m in months if m is not None]
        if not known:
            return Cutoff(not months, None)
        return lookback_cutoff(self.read_stored().where(F.col(self.PARTITION) == max(known)), self.ts, lookback)

    def _months_filter(self, months: set[int | None]) -> Column:
        """Partition filter for a set of months; Spark prunes the other folders."""
        known = sorted(m for m in months if m is not None)
        cond = F.col(self.PARTITION).isin(known) if known else F.lit(False)
        if None in months:
            cond = cond | F.col(self.PARTITION).isNull()
        return cond

    def _months_holding(self, batch: DataFrame) -> set[int | None]:
        """Months with batch rows or stored rows of batch keys. A bounded list.

        The range of the batch keys goes into the scan of the stored keys. Keys rise with
        time, so a daily batch skips nearly all files.
        """
        low, high = batch.agg(F.min(self.key), F.max(self.key)).first()
        months = batch.select(self.PARTITION)
        if low is not None:
            keys = batch.select(F.col(self.key).alias("_batch_key")).distinct()
            older = (self.read_stored().where(F.col(self.key).between(low, high))
                     .join(keys, F.col(self.key) == F.col("_batch_key"), "left_semi"))
            months = months.unionByName(older.select(self.PARTITION))
        return {r[0] for r in months.distinct().collect()}

    def load(self, batch: DataFrame, notes: dict[str, int] | None = None) -> DataFrame:
        """Upsert ``batch`` by key and return the table as stored afterwards.

        ``notes`` are stored in the same step as the rows, so they say what the table holds.
        """
        # Stage the batch once: it is read for its keys, its months and its rows.
        batch = self.warehouse.stage(batch.withColumn(self.PARTITION, month_key(self.ts)), self.name, self.namespace)
        months = self._months_holding(batch)
        content = upsert(self.read_stored().where(self._months_filter(months)), batch, self.key)
        self.warehouse.replace_partitions(content, self.name, self.namespace, self.PARTITION, emptied=months, notes=notes)
        return self.read()

    def replace_months(self, source: DataFrame, months: set[int | None]) -> DataFrame:
        """Give the named months (yyyymm, None for rows without a time) the rows of ``source``.

        Other months are neither read nor written.
        """
        rows = source.withColumn(self.PARTITION, month_key(self.ts)).where(self._months_filter(months))
        self.warehouse.replace_partitions(_union_evolving(self.read_stored().limit(0), rows), self.name, self.namespace,
                                          self.PARTITION, emptied=months)
        return self.read()
