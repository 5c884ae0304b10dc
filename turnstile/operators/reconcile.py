"""Comparing two versions of a table, and landed feed rows with their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import written_date
from turnstile.sources.schemas import FEED_FIELDS


def row_differences(left: DataFrame, right: DataFrame, key: str | Column,
                    left_name: str = "rows_left", right_name: str = "rows_right",
                    only_changed: bool = True) -> DataFrame:
    """Keys whose multisets of whole rows differ between ``left`` and ``right``.

    One row per such key (NULL is one key) with its row count on each side.
    Both sides are read once: equal whole rows are counted per side, then the
    counts are summed by key. Rows travel as their key and a 128-bit digest of all
    their values, a fraction of a wide row. With ``only_changed`` off, all keys are returned with
    a ``changed`` flag. ``key`` is a column or an expression over the columns;
    an expression needs an alias.
    """
    cols = left.columns
    both = (left.withColumns({"_left": F.lit(1), "_right": F.lit(0)})
            .unionByName(right.select(*cols).withColumns({"_left": F.lit(0), "_right": F.lit(1)})))
    # As a JSON array of texts, in which NULL differs from any text.
    digest = F.unhex(F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))))
    keyed = both.select(key, digest.alias("_row"), "_left", "_right")
    name = keyed.columns[0]
    rows = keyed.groupBy(name, "_row").agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    keys = rows.groupBy(name).agg(F.sum("_left").alias(left_name), F.sum("_right").alias(right_name),
                                 F.bool_or(F.col("_left") != F.col("_right")).alias("changed"))
    return keys.where("changed").drop("changed") if only_changed else keys


def feed_differences(feed: DataFrame, stg_sales: DataFrame, stg_dates: DataFrame) -> DataFrame:
    """Feed rows that no source sale of their id equals.

    Gives ``file_name``, ``loaded_at``, ``sale_id``, ``status`` and ``differs``. A row is
    'missing' if the source lacks its sale id, else 'different'; ``differs`` then
    lists the fields whose value none of the id's source rows has (empty if each
    value occurs, but never together). NULL equals NULL. Feed days are written
    yyyymmdd and compared as dates; a number that is no date equals nothing.
    """
    fields = [name for name, _ in FEED_FIELDS[1:]]
    own = {"qty_sold": "quantity_sold", "date_id": "date"}
    source = (stg_sales.join(stg_dates.select("date_id", "date"), "date_id", "left")
              .groupBy("sale_id")  # a sale and its few corrections
              .agg(F.collect_set(F.struct(*[F.col(own.get(f, f)).alias(f) for f in fields])).alias("_sales")))
    rows = feed.withColumn("_day", written_date(F.col("date_id"))).join(source, "sale_id", "left")

    def equal(sale: Column, field: str) -> Column:
        if field == "date_id":
            no_date = F.col("date_id").isNotNull() & F.col("_day").isNull()
            return ~no_date & sale[field].eqNullSafe(F.col("_day"))
        return sale[field].eqNullSafe(F.col(field))

    def all_equal(sale: Column) -> Column:
        found = F.lit(True)
        for field in fields:
            found = found & equal(sale, field)
        return found

    def occurs(field: str) -> Column:
        return F.exists("_sales", lambda sale: equal(sale, field))

    differs = F.concat_ws(",", *[F.when(~occurs(field), field) for field in fields])
    missing = F.col("_sales").isNull()
    return (rows.where(missing | ~F.exists("_sales", all_equal))
            .select("file_name", "loaded_at", "sale_id",
                    F.when(missing, "missing").otherwise("different").alias("status"),
                    F.when(~missing, differs).alias("differs")))
