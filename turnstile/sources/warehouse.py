"""Stored tables: namespaces, and writes that readers see whole or not at all.

A table is a folder at ``<root>/<namespace>/<name>``. A namespace is a folder,
created by the first write into it. Every write puts its Parquet files into new
folders, then adds a small pointer file that lists the folders which now make up
the table. Readers follow the newest pointer, so

* a write that fails midway changes nothing: its folders are in no pointer;
* a reader sees the former or the new table, never a mix, and rows read before a
  write stay readable after it, so a table can be computed from itself;
* ``replace_partitions`` writes only the partitions that change and keeps the folders
  of the others;
* columns can be added without rewriting older files, which lack them: the pointer
  holds the table's schema, and missing values read as NULL.

Folders of former versions stay until whoever runs the warehouse deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources import files

DEFAULT_NAMESPACE = "public"
_LOAD = "_load"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def namespace_for(layer: str | None, pr: int | str | None = None,
                  default: str = DEFAULT_NAMESPACE) -> str:
    """Namespace of a model: the default one without a layer, ``ci_pr_<pr>_<layer>``
    for a pull-request build, else the layer with surrounding white space removed."""
    if layer is None:
        return default
    if pr is not None and str(pr) != "":
        return f"ci_pr_{pr}_{layer.strip()}"
    return layer.strip()


# Up to so many rows, a write puts those of a partition into one file.
FEW_ROWS = 100_000


def _few_together(df: DataFrame, partition_by: str) -> DataFrame:
    """Bring the rows of each partition together if there are few.

    Each task adds a file to every partition that it has rows for. That would leave
    small loads in tiny files, but shuffling a large table's wide rows costs more than its
    files. The count stops beyond ``FEW_ROWS``.
    """
    return df.hint("rebalance", partition_by) if df.limit(FEW_ROWS + 1).count() <= FEW_ROWS else df


def _compressed(writer: DataFrameWriter) -> DataFrameWriter:
    """Compress well: a third of a stored fact are surrogate keys, on which Spark's default saves nothing."""
    return writer.option("compression", "zstd")


@dataclass(frozen=True)
class TableVersion:
    """What a pointer file says: the run that wrote it, what the job noted about the rows, the
    schema, the partition column, and for each partition value, as in its folder's name,
    the folder that holds it."""

    number: int
    run: str | None
    notes: dict[str, int]
    schema: T.StructType
    partition_by: str | None
    folders: dict[str, str]

    def values(self) -> list[str | None]:
        """The partition values that have rows, as text."""
        return [None if v == _NULL_FOLDER else v for v in self.folders]


@dataclass
class Warehouse:
    """Tables under one root folder (a shared file system on a cluster).

    ``run`` names the run that writes, so that a repetition can tell what it has done already.
    """

    spark: SparkSession
    root: str
    run: str | None = None

    def path(self, name: str, namespace: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}/{name}"

    def version(self, name: str, namespace: str) -> TableVersion | None:
        """The newest complete version of a table, if there is one."""
        pointers = files.names(self.spark, f"{self.path(name, namespace)}/_versions/[0-9]*")
        if not pointers:
            return None
        newest = max(pointers)
        state = json.loads(files.read_text(self.spark, newest))
        return TableVersion(int(newest.rsplit("/", 1)[1]), state["run"], state["notes"], T.StructType.fromJson(state["schema"]),
                            state["partition_by"], state["folders"])

    def exists(self, name: str, namespace: str) -> bool:
        """Whether a table has been written."""
        return self.version(name, namespace) is not None

    def read(self, name: str, namespace: str) -> DataFrame:
        """The table as it stands now; later writes don't change what the result reads."""
        version = self.version(name, namespace)
        if version is None:
            raise LookupError(f"table {namespace}.{name} has not been written")
        if not version.folders:
            return self.spark.createDataFrame([], version.schema)
        path = self.path(name, namespace)
        reader = self.spark.read.schema(version.schema)
        if version.partition_by:
            reader = reader.option("basePath", path)
        return reader.parquet(*[f"{path}/{folder}" for folder in version.folders.values()]).select(
            *version.schema.fieldNames())

    def replace(self, df: DataFrame, name: str, namespace: str, partition_by: str | None = None,
                notes: dict[str, int] | None = None) -> DataFrame:
        """Make ``df`` the whole content of the table and return it read back."""
        before = self.version(name, namespace)
        written = self._write(df, name, namespace, partition_by)
        self._publish(before, df.schema, partition_by, written, notes or {}, name, namespace)
        return self.read(name, namespace)

    def replace_partitions(self, df: DataFrame, name: str, namespace: str, partition_by: str,
                           emptied: Iterable = (), notes: dict[str, int] | None = None) -> None:
        """Replace the partitions that ``df`` has rows for, and drop those of the values ``emptied``.

        Other partitions keep their files, and the table keeps what was noted about them.
        ``df`` may have columns that the table lacks.
        """
        before = self.version(name, namespace)
        written = self._write(df, name, namespace, partition_by)
        gone = {_NULL_FOLDER if v is None else str(v) for v in emptied}
        kept = {v: folder for v, folder in (before.folders if before else {}).items() if v not in gone}
        notes = (before.notes if before else {}) | (notes or {})
        self._publish(before, df.schema, partition_by, kept | written, notes, name, namespace)

    def _write(self, df: DataFrame, name: str, namespace: str, partition_by: str | None) -> dict[str, str]:
        """Write into new folders and return them by partition value."""
        path, load = self.path(name, namespace), uuid.uuid4().hex
        if not partition_by:
            _compressed(df.write).parquet(f"{path}/{_LOAD}={load}")
            return {"": f"{_LOAD}={load}"}
        (_compressed(_few_together(df, partition_by).withColumn(_LOAD, F.lit(load)).write).mode("append")
         .partitionBy(partition_by, _LOAD).parquet(path))
        found = [p.rsplit("/", 2)[1:] for p in files.names(self.spark, f"{path}/{partition_by}=*/{_LOAD}={load}")]
        return {partition.split("=", 1)[1]: f"{partition}/{folder}" for partition, folder in found}

    def _publish(self, before: TableVersion | None, schema: T.StructType, partition_by: str | None,
                 folders: dict[str, str], notes: dict[str, int], name: str, namespace: str) -> None:
        """Switch readers to the given folders. Fails if another job wrote the table meanwhile."""
        number = before.number + 1 if before else 1
        state = {"run": self.run, "notes": notes, "schema": schema.jsonValue(), "partition_by": partition_by,
                 "folders": folders}
        files.create_text(self.spark, f"{self.path(name, namespace)}/_versions/{number:012d}", json.dumps(state))

    def stage(self, df: DataFrame, name: str, namespace: str) -> DataFrame:
        """Write rows that a job reads several times to a folder of their own and read them back."""
        path = f"{self.root.rstrip('/')}/{namespace}/_staged/{name}-{uuid.uuid4().hex}"
        _compressed(df.write).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
