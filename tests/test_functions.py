"""Column functions on hand-made rows."""

from decimal import Decimal

from turnstile.functions import (
    buyer_segment,
    interest_segment,
    net_revenue,
    safe_divide,
    seller_segment,
    surrogate_key,
)
from turnstile.functions.columns import repeated_values
from turnstile.plans.intermediate import COMMISSION_RATE_TYPE


def test_net_revenue_and_commission_rate(spark):
    df = spark.createDataFrame([(Decimal("149.50"), Decimal("14.95"))],
                               "price decimal(8,2), commission decimal(8,2)")
    row = df.select(net_revenue("price", "commission").alias("net"),
                    safe_divide("commission", "price", COMMISSION_RATE_TYPE).alias("rate")).first()
    assert row["net"] == Decimal("134.55")
    assert row["rate"] == Decimal("0.10000000000")


def test_safe_divide_null_rules(spark):
    df = spark.createDataFrame([(1, 0), (None, 0), (1, None), (None, 2), (3, 2)], "n int, d int")
    got = [r[0] for r in df.select(safe_divide("n", "d", "double")).collect()]
    assert got == [0.0, 0.0, None, None, 1.5]


def test_surrogate_key_of_id_and_null(spark):
    df = spark.createDataFrame([(900001,), (None,)], "sale_id bigint")
    got = [r[0] for r in df.select(surrogate_key("sale_id")).collect()]
    assert got == ["5a1c0540a0374eb9ff78d7785693f7dc", "f14cc5cdce0420f4a5a6b6d9d7b85f39"]


def test_buyer_segment_boundaries(spark):
    values = ["0", "0.01", "199.99", "200", "499.99", "500"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "s decimal(18,2)")
    got = [r[0] for r in df.select(buyer_segment("s")).collect()]
    assert got == ["Inactive", "Occasional", "Occasional", "Regular", "Regular", "VIP"]


def test_seller_segment_counts_listings(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (4,), (5,)], "n bigint")
    got = [r[0] for r in df.select(seller_segment("n")).collect()]
    assert got == ["Buyer Only", "New Seller", "Active Seller", "Active Seller", "Power Seller"]


def test_interest_segment_first_true_flag_wins(spark):
    schema = ("likes_sports boolean, likes_concerts boolean, likes_theatre boolean, "
              "likes_broadway boolean, likes_musicals boolean")
    rows = [(True, True, None, None, None), (None, True, None, None, None),
            (False, False, False, False, True), (None, None, None, None, None)]
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(interest_segment()).collect()]
    assert got == ["Sports", "Concerts", "Shows", "General"]


def test_safe_divide_never_divides_by_zero_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"))], "n decimal(8,2), d decimal(8,2)")
    assert df.select(safe_divide("n", "d", COMMISSION_RATE_TYPE)).first()[0] == 0


def test_repeated_values_within_and_beyond_the_budget(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,), (None,), (None,)], "id bigint")
    for budget in (8, 16, 1000):
        assert sorted(r[0] for r in repeated_values(df, "id", budget).collect()) == [2, 3]
    assert repeated_values(df.distinct(), "id").collect() == []
