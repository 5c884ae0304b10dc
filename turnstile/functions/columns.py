"""Column-level building blocks. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL key part when hashing surrogate keys, so that a
# NULL id still gets a stable, non-NULL key.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(price: Column | str, commission: Column | str) -> Column:
    """Price paid minus commission (decimal, exact)."""
    return _col(price) - _col(commission)


def safe_divide(numerator: Column | str, denominator: Column | str,
                result_type: T.DataType | None = None) -> Column:
    """``n / d``, but 0 when ``d`` is 0 (even for a NULL ``n``), and NULL when ``d`` is NULL.

    The division sits in the ELSE branch of a CASE, so ANSI mode never sees a
    division by zero. ``result_type`` pins the type of both branches.
    """
    n, d = _col(numerator), _col(denominator)
    quotient = n / d
    zero = F.lit(0)
    if result_type is not None:
        zero = zero.cast(result_type)
        quotient = quotient.cast(result_type)
    return F.when(d == 0, zero).otherwise(quotient)


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns as text, joined by ``-``; NULL parts become a token."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL_TOKEN)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def buyer_segment(total_spent: Column | str) -> Column:
    """VIP from 500 spent, Regular from 200, Occasional above 0, else Inactive."""
    c = _col(total_spent)
    return (F.when(c >= 500, "VIP").when(c >= 200, "Regular")
            .when(c > 0, "Occasional").otherwise("Inactive"))


def seller_segment(total_listings: Column | str) -> Column:
    """By listings, not sales: Power Seller from 5, Active Seller from 2, New Seller at 1."""
    c = _col(total_listings)
    return (F.when(c >= 5, "Power Seller").when(c >= 2, "Active Seller")
            .when(c == 1, "New Seller").otherwise("Buyer Only"))


def interest_segment(sports: Column | str = "likes_sports",
                     concerts: Column | str = "likes_concerts",
                     theatre: Column | str = "likes_theatre",
                     broadway: Column | str = "likes_broadway",
                     musicals: Column | str = "likes_musicals") -> Column:
    """First true flag wins: Sports, then Concerts, then any stage flag as Shows.

    A NULL flag never matches, because a CASE branch only fires on TRUE.
    """
    shows = _col(theatre) | _col(broadway) | _col(musicals)
    return (F.when(_col(sports), "Sports").when(_col(concerts), "Concerts")
            .when(shows, "Shows").otherwise("General"))


BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024


def estimated_width(dtype: T.DataType) -> int:
    """Bytes per value as Spark's size estimates count them (text: 20)."""
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    return 20


def broadcast_if_small(df: DataFrame, budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its rows provably fit a byte budget.

    The row cap is the budget over Spark's estimated row width (the default
    size of each column type), and the count stops after cap + 1 rows, so the
    check is bounded work. Beyond the cap the DataFrame is returned as is and
    Spark picks a shuffle join (AQE can still switch to a broadcast from real
    sizes). This check exists because Spark's plan-time estimate of a join of
    small tables multiplies their sizes, so a small joined dimension would
    otherwise never be broadcast.
    """
    row_bytes = max(8, sum(estimated_width(f.dataType) for f in df.schema.fields))
    max_rows = max(1, budget_bytes // row_bytes)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def repeated_values(df: DataFrame, column: str, budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """The values of ``column`` that several rows have, for a join with ``df``; NULL is none.

    Only the column's values are shuffled, and only once: if the repeated ones fit the byte budget of
    a broadcast, they are fetched as they are found. Beyond it they are a plan of their own.
    """
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)
    most = max(1, budget_bytes // max(8, estimated_width(repeated.schema[0].dataType)))
    found = repeated.limit(most + 1).toArrow()
    if found.num_rows > most:
        return repeated
    return F.broadcast(df.sparkSession.createDataFrame(found, repeated.schema))


def zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL with 0 in ``cols``, keeping each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in cols})


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime`` or ISO text.

    Going through text keeps the wall-clock value exact whatever the time
    zones of the Python process and the Spark session.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast(T.TimestampNTZType())


def written_date(number: Column) -> Column:
    """The date that a number writes as yyyymmdd; NULL if it is none."""
    parts = F.regexp_replace(number.cast("string"), r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
    return F.when(number.cast("string").rlike(r"^\d{8}$"), parts.try_cast("date"))
