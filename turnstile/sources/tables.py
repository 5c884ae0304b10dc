"""Scanning raw sources with their declared schemas, and staging views over them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile.sources.schemas import SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it with another type."""


def source_path(root: str, name: str) -> str:
    """Location of source ``name`` under a folder holding one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_source_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise if a declared column is missing or has another type; extra columns are fine."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"source {name}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Scan one source with its declared schema.

    The file's own schema (read from the Parquet footers only) is checked first,
    because a declared schema alone would silently turn a missing column into
    NULLs. Extra columns in the file are not read.
    """
    declared = schema or SOURCE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_source_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


@dataclass(frozen=True)
class SourceSet:
    """Where each raw source lives; every read is lazy and re-scans the files."""

    spark: SparkSession
    paths: dict[str, str]

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str,
                    names: list[str] | None = None) -> "SourceSet":
        wanted = names or list(SOURCE_SCHEMAS)
        return cls(spark, {n: source_path(root, n) for n in wanted})

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.paths[name], name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame under ``name`` for SQL users without copying data."""
    df.createOrReplaceTempView(name)
    return df


def register_sql_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Register a view by its SQL text.

    Spark stores the text of such a view and resolves it again on every use, so
    each query re-reads the source files as they are then, and a dropped source
    column fails the query that uses it.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {select_sql}")
