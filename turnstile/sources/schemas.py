"""Declared schemas of the raw sources, the sales feed and the two output contracts."""

from __future__ import annotations

from pyspark.sql import types as T

_B = T.BooleanType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_H = T.ShortType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(8, 2)

LIKE_FLAGS = ["sports", "theatre", "concerts", "jazz", "classical",
              "opera", "rock", "vegas", "broadway", "musicals"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEMBER_FIELDS = [
    ("userid", _L), ("username", _S), ("firstname", _S), ("lastname", _S),
    ("city", _S), ("state", _S), ("email", _S), ("phone", _S),
    *[(f"like{f}", _B) for f in LIKE_FLAGS],
]

# The seven raw sources as loads deliver them; every column is nullable and
# keys are enforced by checks, not by the schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "ticket_sales": _struct(
        ("salesid", _L), ("listid", _L), ("sellerid", _L), ("buyerid", _L),
        ("eventid", _L), ("dateid", _I), ("qtysold", _H), ("pricepaid", MONEY),
        ("commission", MONEY), ("saletime", _TS)),
    "members": _struct(*MEMBER_FIELDS),
    "showings": _struct(
        ("eventid", _L), ("venueid", _H), ("catid", _H), ("dateid", _I),
        ("eventname", _S), ("starttime", _TS)),
    "venues": _struct(
        ("venueid", _H), ("venuename", _S), ("venuecity", _S), ("venuestate", _S),
        ("venueseats", _I)),
    "listings": _struct(
        ("listid", _L), ("sellerid", _L), ("eventid", _L), ("dateid", _I),
        ("numtickets", _H), ("priceperticket", MONEY), ("totalprice", MONEY),
        ("listtime", _TS)),
    "categories": _struct(
        ("catid", _H), ("catgroup", _S), ("catname", _S), ("catdesc", _S)),
    "calendar_days": _struct(
        ("dateid", _I), ("caldate", T.DateType()), ("day", _S), ("week", _H),
        ("month", _S), ("qtr", _S), ("year", _H), ("holiday", _B)),
    # Full copies of the member source taken at successive extract times.
    "member_extracts": _struct(("extracted_at", _TS), *MEMBER_FIELDS),
    # The warehouse's statement log, read by the activity report.
    "query_history": _struct(
        ("query_id", _L), ("user_id", _I), ("status", _S), ("start_time", _TS),
        ("elapsed_time", _L), ("query_text", _S)),
    # Landed feed files, one row per physical line.
    "sales_feed_lines": _struct(
        ("file_name", _S), ("arrived_at", _TS), ("line_no", _I), ("line", _S)),
    "sales_mirror_lines": _struct(
        ("file_name", _S), ("arrived_at", _TS), ("line_no", _I), ("line", _S)),
    # When each sale reached the source.
    "sale_arrivals": _struct(("salesid", _L), ("arrived_at", _TS)),
}

# The raw sales feed table: ten typed fields bound by position, then the
# load time, which the files do not carry.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("sale_id", _L), ("listing_id", _L), ("seller_id", _L), ("buyer_id", _L),
    ("event_id", _L), ("date_id", _I), ("qty_sold", _H), ("price_paid", MONEY),
    ("commission", MONEY), ("sale_at", _TS),
]
FEED_HEADER = ",".join(n for n, _ in FEED_FIELDS)
FEED_TABLE_SCHEMA = _struct(("file_name", _S), *FEED_FIELDS, ("loaded_at", _TS))

# Output contract of the sales fact: 25 columns, fct_sale_sk never NULL.
FCT_SALES_CONTRACT = _struct(
    ("fct_sale_sk", _S), ("sale_id", _L), ("event_id", _L), ("buyer_id", _L),
    ("seller_id", _L), ("listing_id", _L), ("quantity_sold", _H), ("price_paid", MONEY),
    ("commission", MONEY), ("commission_rate", T.DecimalType(19, 11)),
    ("net_revenue", T.DecimalType(9, 2)), ("category_group", _S), ("sale_at", _TS),
    ("sale_date", T.DateType()), ("sale_year", _H), ("sale_week", _H),
    ("is_holiday", _B), ("event_name", _S), ("event_start_at", _TS),
    ("category_id", _H), ("category_name", _S), ("venue_id", _H),
    ("venue_name", _S), ("venue_city", _S), ("venue_seats", _I))
FCT_SALES_NOT_NULL = ["fct_sale_sk"]

# Output contract of the user dimension: 19 columns.
DIM_USERS_CONTRACT = _struct(
    ("user_id", _L), ("first_name", _S), ("last_name", _S), ("city", _S),
    ("likes_sports", _B), ("likes_concerts", _B), ("likes_theatre", _B),
    ("likes_broadway", _B), ("likes_musicals", _B), ("total_purchases", _L),
    ("total_spent", T.DecimalType(18, 2)), ("avg_order_value", T.DecimalType(12, 6)),
    ("first_purchase_at", _TS), ("last_purchase_at", _TS), ("total_sales", _L),
    ("total_earned", T.DecimalType(19, 2)), ("total_listings", _L),
    ("total_listed_value", T.DecimalType(18, 2)), ("avg_ticket_price", T.DecimalType(12, 6)))
DIM_USERS_NOT_NULL = ["user_id", "total_purchases", "total_spent"]

CONTRACTS = {
    "fct_sales": (FCT_SALES_CONTRACT, FCT_SALES_NOT_NULL),
    "dim_users": (DIM_USERS_CONTRACT, DIM_USERS_NOT_NULL),
}
