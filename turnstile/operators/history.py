"""Type-2 history (slowly changing dimension) of a keyed source.

A run compares the source, taken at run time ``t``, with the open versions
of the history:

* a new key gets a version valid from ``t``;
* a key whose tracked columns differ (NULL equals only NULL) has its open
  version closed at ``t`` and a new one opened;
* anything else changes nothing; untracked columns keep their first values,
  and keys missing from the source stay open.

Storage: the history table is partitioned by ``valid_to``. Open versions sit
in the NULL partition and versions closed by a run in that run's partition, so
a run rewrites only the open partition and the one partition it closes into.
Closed versions are never rewritten, and re-running a run writes the same two
partitions again with the same content.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import ts_literal
from turnstile.sources.warehouse import Warehouse

META_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def history_schema(source_schema: T.StructType) -> T.StructType:
    meta = [T.StructField("scd_id", T.StringType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType())]
    return T.StructType(list(source_schema.fields) + meta)


def _scd_id(key: str, run_ts: F.Column) -> F.Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), run_ts.cast("string")))


def _changed(tracked: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"s.{c}").eqNullSafe(F.col(f"o.{c}"))
    return cond


def scd2_changes(open_versions: DataFrame, source: DataFrame, key: str,
                 tracked: list[str], run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Versions to insert and open versions to close for one run.

    Returns ``(inserted, closed)``; ``closed`` holds the closed rows with
    ``valid_to = run_ts``. Exact repeat source rows count once. The source is
    joined to the open versions on the key (one open version per key), so the
    work is one shuffle of source and open versions on the key.
    """
    ts = ts_literal(run_ts)
    cols = source.columns
    s = source.dropDuplicates().alias("s")
    o = open_versions.alias("o")
    j = s.join(o, F.col(f"s.{key}") == F.col(f"o.{key}"), "left")
    is_new = F.col(f"o.{key}").isNull()
    inserted = (j.where(is_new | _changed(tracked))
                 .select(*[F.col(f"s.{c}").alias(c) for c in cols])
                 .withColumns({"scd_id": _scd_id(key, ts), "updated_at": ts,
                               "valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")}))
    changed_keys = (j.where(~is_new & _changed(tracked))
                     .select(F.col(f"o.{key}").alias("_k")).distinct())
    closed = (open_versions.join(changed_keys, F.col(key) == F.col("_k"), "left_semi")
              .withColumn("valid_to", ts))
    return inserted, closed


def scd2_next(history: DataFrame | None, source: DataFrame, key: str,
              tracked: list[str], run_ts: datetime) -> DataFrame:
    """The whole history after one run (for in-memory use and tests)."""
    if history is None:
        empty = source.limit(0).withColumns({
            "scd_id": F.lit(None).cast("string"),
            "updated_at": F.lit(None).cast("timestamp_ntz"),
            "valid_from": F.lit(None).cast("timestamp_ntz"),
            "valid_to": F.lit(None).cast("timestamp_ntz")})
        history = empty
    open_versions = history.where(F.col("valid_to").isNull())
    inserted, closed = scd2_changes(open_versions, source, key, tracked, run_ts)
    closed_keys = closed.select(F.col(key).alias("_k"))
    still_open = open_versions.join(closed_keys, F.col(key) == F.col("_k"), "left_anti")
    return (history.where(F.col("valid_to").isNotNull())
                   .unionByName(closed).unionByName(still_open).unionByName(inserted))


class HistoryTable:
    """A type-2 history stored in a ``Warehouse``, updated one run at a time."""

    def __init__(self, warehouse: Warehouse, name: str, namespace: str,
                 source_schema: T.StructType, key: str, tracked: list[str]):
        self.warehouse = warehouse
        self.name = name
        self.namespace = namespace
        self.schema = history_schema(source_schema)
        self.key = key
        self.tracked = tracked

    def read(self) -> DataFrame:
        if not self.warehouse.exists(self.name, self.namespace):
            return self.warehouse.spark.createDataFrame([], self.schema)
        return self.warehouse.read(self.name, self.namespace)

    def apply(self, source: DataFrame, run_ts: datetime) -> None:
        """Run the snapshot for ``source`` at ``run_ts`` and store the result.

        One job rewrites two partitions: the open versions (NULL ``valid_to``)
        and those closed at ``run_ts``; every older partition stays as written.
        """
        cols = [f.name for f in self.schema.fields]
        open_versions = self.read().where(F.col("valid_to").isNull())
        inserted, closed = scd2_changes(open_versions, source, self.key, self.tracked, run_ts)
        closed_keys = closed.select(F.col(self.key).alias("_k")).distinct()
        still_open = open_versions.join(closed_keys, F.col(self.key) == F.col("_k"), "left_anti")
        rows = closed.unionByName(still_open).unionByName(inserted).select(*cols)
        self.warehouse.replace_partitions(rows, self.name, self.namespace, "valid_to", emptied=[None])


def as_of(history: DataFrame, at: datetime, columns: list[str]) -> DataFrame:
    """The version of each key valid at ``at``: ``valid_from <= at < valid_to`` (open = unbounded)."""
    ts = ts_literal(at)
    valid = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    return history.where(valid).select(*columns, "valid_from")


def integrity_violations(history: DataFrame, key: str) -> DataFrame:
    """Keys breaking a history rule, with (open_versions, overlaps, bad_intervals).

    Overlapping pairs are counted with a sweep over start and end events per
    key instead of pairing versions: at each start, the number of versions
    already open is the number of earlier versions it overlaps. Empty or
    inverted intervals (``valid_to <= valid_from``) overlap nothing and are
    counted as bad.
    """
    h = history.select(key, "valid_from", "valid_to")
    per_key = h.groupBy(key).agg(
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("bad_intervals"))
    proper = h.where(F.col("valid_from").isNotNull()
                     & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    # At equal times an end (order 0) comes before a start (order 1): half-open intervals.
    events = (proper.select(key, F.col("valid_from").alias("t"), F.lit(1).alias("order"),
                            F.lit(1).alias("delta"))
              .unionByName(proper.where(F.col("valid_to").isNotNull())
                           .select(key, F.col("valid_to").alias("t"), F.lit(0).alias("order"),
                                   F.lit(-1).alias("delta"))))
    w = (Window.partitionBy(key).orderBy("t", "order")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = events.withColumn("active", F.sum("delta").over(w))
    overlaps = (swept.where(F.col("delta") == 1)
                .groupBy(key).agg(F.sum(F.col("active") - 1).alias("overlaps")))
    out = (per_key.join(overlaps, key, "left")
           .select(key, F.col("open_versions").cast("long"),
                   F.coalesce(F.col("overlaps"), F.lit(0)).cast("long").alias("overlaps"),
                   F.col("bad_intervals").cast("long")))
    return out.where((F.col("open_versions") != 1) | (F.col("overlaps") != 0)
                     | (F.col("bad_intervals") != 0))
