"""Setting source rows aside that would fail the warehouse's checks.

Each staged row gets the list of its faults; rows without any are kept. Faults cascade: a
sale goes, too, if what it refers to was set aside. Exact repeats of a row count once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import broadcast_if_small, net_revenue, repeated_values
from turnstile.operators.quality import ACCEPTED_VALUES, NOT_NULL_COLUMNS, UNIQUE_COLUMNS

FAULTS = "faults"


def _faults(cases: Mapping[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(case, F.lit(text)) for text, case in cases.items()]))


def own_faults(staged: DataFrame, model: str, required: tuple[str, ...] = ()) -> DataFrame:
    """The distinct rows of a staged model, with the checks on that model that each breaks.

    ``required`` names columns that must not be NULL beyond those that the checks name.
    Of rows that share a key, all are at fault.
    """
    column = next(c for m, c in UNIQUE_COLUMNS if m == model)
    cases = {f"{c} is missing": F.col(c).isNull() for c in (*NOT_NULL_COLUMNS[model], *required)}
    cases[f"{column} is not unique"] = F.col("_sharing") > 1
    # A row whose key occurs once repeats no other, so only the few others are shuffled and compared.
    repeated = repeated_values(staged, column)
    alone = staged.where(F.col(column).isNotNull()).join(repeated, column, "left_anti").withColumn("_sharing", F.lit(1))
    alike = (staged.join(repeated, column, "left_semi").distinct()
             .withColumn("_sharing", F.count(F.lit(1)).over(Window.partitionBy(column))))
    keyless = staged.where(F.col(column).isNull()).distinct().withColumn("_sharing", F.lit(1))
    rows = alone.unionByName(alike).unionByName(keyless)
    for column, values in [(c, v) for m, c, v in ACCEPTED_VALUES if m == model]:
        cases[f"{column} is not accepted"] = ~F.col(column).isin(*values)
    return rows.withColumn(FAULTS, _faults(cases)).select(*staged.columns, FAULTS)


def kept(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size(FAULTS) == 0).drop(FAULTS)


def set_aside(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size(FAULTS) > 0)


def sale_faults(sales: DataFrame, users: DataFrame, events: DataFrame, categories: DataFrame, dates: DataFrame) -> DataFrame:
    """Add to flagged sales what is wrong with their amounts and with the kept rows they refer to."""
    sold = events.where("event_name is not null").join(categories, "category_id", "left_semi")
    parents = {"buyer_id": (users, "user_id"), "seller_id": (users, "user_id"), "event_id": (sold, "event_id"),
               "date_id": (dates, "date_id")}
    columns, cases = sales.columns, {}
    for column, (parent, key) in parents.items():
        # Keys of kept rows are unique, so the join repeats no sale.
        keys = parent.select(F.col(key).alias(column), F.lit(True).alias(f"_{column}_kept"))
        sales = sales.join(broadcast_if_small(keys), column, "left")
        cases[f"{column} refers to no kept row"] = F.col(f"_{column}_kept").isNull()
    amounts = {"quantity_sold": F.col("quantity_sold"), "price_paid": F.col("price_paid"),
               "net revenue": net_revenue("price_paid", "commission")}
    cases |= {f"{name} is not above zero": ~F.coalesce(value > 0, F.lit(False)) for name, value in amounts.items()}
    return sales.withColumn(FAULTS, F.concat(FAULTS, _faults(cases))).select(*columns)


def flag_sources(staged: Mapping[str, DataFrame], store: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Every staged model with the faults of each row. ``store`` writes a model and reads it back."""
    flagged = {model: store(own_faults(df, model, ("username",) if model == "stg_users" else ()), model)
               for model, df in staged.items() if model != "stg_sales"}
    parents = [kept(flagged[m]) for m in ("stg_users", "stg_events", "stg_categories", "stg_dates")]
    sales = sale_faults(own_faults(staged["stg_sales"], "stg_sales"), *parents)
    return flagged | {"stg_sales": store(sales, "stg_sales")}
