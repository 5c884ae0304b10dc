"""Schema and not-null contracts, enforced before a model is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.schemas import CONTRACTS

SCHEMA_REPORT = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


class ContractViolation(ValueError):
    """A model does not match its contract; the write is refused."""


def schema_differences(schema: T.StructType, contract: T.StructType) -> list[tuple[str, str | None, str]]:
    """(column, expected type, status) per contract column and per extra column.

    Status is 'ok', 'mistyped', 'missing' or 'extra'. Columns match by name;
    only the data type is compared, not nullability.
    """
    have = {f.name: f.dataType for f in schema.fields}
    out = []
    for f in contract.fields:
        if f.name not in have:
            status = "missing"
        elif have[f.name] != f.dataType:
            status = "mistyped"
        else:
            status = "ok"
        out.append((f.name, f.dataType.simpleString(), status))
    wanted = {f.name for f in contract.fields}
    out += [(f.name, None, "extra") for f in schema.fields if f.name not in wanted]
    return out


def schema_check(spark: SparkSession, df: DataFrame, model: str,
                 contract: T.StructType | None = None) -> DataFrame:
    """Schema contract report of one model. Only the schema is read, no data."""
    contract = contract or CONTRACTS[model][0]
    rows = [(model, c, t, s) for c, t, s in schema_differences(df.schema, contract)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def provably_not_null(df: DataFrame) -> set[str]:
    """Columns whose expressions Spark proves can never be NULL (for example a
    hash of a coalesced key); their constraint needs no data scan."""
    return {f.name for f in df.schema.fields if not f.nullable}


def not_null_check(df: DataFrame, model: str, columns: list[str] | None = None) -> DataFrame:
    """(model, column_name, null_rows, status) for each constrained column, in one scan.

    Columns proved non-NULL by the schema count 0 without reading data.
    """
    columns = columns if columns is not None else CONTRACTS[model][1]
    proven = provably_not_null(df)
    counts = df.agg(*[(F.lit(0) if c in proven else F.count_if(F.col(c).isNull())).alias(f"n{i}")
                      for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.col(f"n{i}").cast("long").alias("null_rows"))
            for i, c in enumerate(columns)]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("status", F.when(F.col("null_rows") == 0, "pass").otherwise("fail"))


def enforce_contract(df: DataFrame, model: str, contract: T.StructType | None = None,
                     not_null: list[str] | None = None) -> DataFrame:
    """Refuse (raise) unless ``df`` matches the contract; return it in contract order.

    New columns must be added to the contract before they can be written.
    The not-null scan is one aggregate over the rows about to be written, and
    is skipped for columns the schema already proves non-NULL, so a contract
    on a large fact does not cost a second pass over it.
    """
    contract_schema, contract_not_null = CONTRACTS.get(model, (None, []))
    contract = contract or contract_schema
    not_null = not_null if not_null is not None else contract_not_null
    bad = [(c, s) for c, _, s in schema_differences(df.schema, contract) if s != "ok"]
    if bad:
        raise ContractViolation(f"{model}: " + ", ".join(f"{c} {s}" for c, s in bad))
    to_scan = [c for c in not_null if c not in provably_not_null(df)]
    if to_scan:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in to_scan]).first()
        nulls = {c: counts[c] for c in to_scan if counts[c]}
        if nulls:
            raise ContractViolation(f"{model}: NULLs in not-null columns {nulls}")
    return df.select(*[f.name for f in contract.fields])
