-- A correct build matches both contracts column by column.
SELECT * FROM (VALUES
    ('fct_sales', 'fct_sale_sk', 'string', 'ok'),
    ('fct_sales', 'sale_id', 'bigint', 'ok'),
    ('fct_sales', 'event_id', 'bigint', 'ok'),
    ('fct_sales', 'buyer_id', 'bigint', 'ok'),
    ('fct_sales', 'seller_id', 'bigint', 'ok'),
    ('fct_sales', 'listing_id', 'bigint', 'ok'),
    ('fct_sales', 'quantity_sold', 'smallint', 'ok'),
    ('fct_sales', 'price_paid', 'decimal(8,2)', 'ok'),
    ('fct_sales', 'commission', 'decimal(8,2)', 'ok'),
    ('fct_sales', 'commission_rate', 'decimal(19,11)', 'ok'),
    ('fct_sales', 'net_revenue', 'decimal(9,2)', 'ok'),
    ('fct_sales', 'category_group', 'string', 'ok'),
    ('fct_sales', 'sale_at', 'timestamp_ntz', 'ok'),
    ('fct_sales', 'sale_date', 'date', 'ok'),
    ('fct_sales', 'sale_year', 'smallint', 'ok'),
    ('fct_sales', 'sale_week', 'smallint', 'ok'),
    ('fct_sales', 'is_holiday', 'boolean', 'ok'),
    ('fct_sales', 'event_name', 'string', 'ok'),
    ('fct_sales', 'event_start_at', 'timestamp_ntz', 'ok'),
    ('fct_sales', 'category_id', 'smallint', 'ok'),
    ('fct_sales', 'category_name', 'string', 'ok'),
    ('fct_sales', 'venue_id', 'smallint', 'ok'),
    ('fct_sales', 'venue_name', 'string', 'ok'),
    ('fct_sales', 'venue_city', 'string', 'ok'),
    ('fct_sales', 'venue_seats', 'int', 'ok'),
    ('dim_users', 'user_id', 'bigint', 'ok'),
    ('dim_users', 'first_name', 'string', 'ok'),
    ('dim_users', 'last_name', 'string', 'ok'),
    ('dim_users', 'city', 'string', 'ok'),
    ('dim_users', 'likes_sports', 'boolean', 'ok'),
    ('dim_users', 'likes_concerts', 'boolean', 'ok'),
    ('dim_users', 'likes_theatre', 'boolean', 'ok'),
    ('dim_users', 'likes_broadway', 'boolean', 'ok'),
    ('dim_users', 'likes_musicals', 'boolean', 'ok'),
    ('dim_users', 'total_purchases', 'bigint', 'ok'),
    ('dim_users', 'total_spent', 'decimal(18,2)', 'ok'),
    ('dim_users', 'avg_order_value', 'decimal(12,6)', 'ok'),
    ('dim_users', 'first_purchase_at', 'timestamp_ntz', 'ok'),
    ('dim_users', 'last_purchase_at', 'timestamp_ntz', 'ok'),
    ('dim_users', 'total_sales', 'bigint', 'ok'),
    ('dim_users', 'total_earned', 'decimal(19,2)', 'ok'),
    ('dim_users', 'total_listings', 'bigint', 'ok'),
    ('dim_users', 'total_listed_value', 'decimal(18,2)', 'ok'),
    ('dim_users', 'avg_ticket_price', 'decimal(12,6)', 'ok')
) AS t(model, column_name, expected_type, status)
