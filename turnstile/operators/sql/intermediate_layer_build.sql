-- The checks of the two intermediate tables.
WITH enriched AS (
    SELECT s.salesid AS sale_id, s.listid AS listing_id, s.sellerid AS seller_id,
           s.buyerid AS buyer_id, s.qtysold AS quantity_sold, s.pricepaid AS price_paid,
           s.commission, s.pricepaid - s.commission AS net_revenue,
           CASE WHEN s.pricepaid = 0 THEN 0
                ELSE round(s.commission::DOUBLE / s.pricepaid::DOUBLE, 11) END AS commission_rate,
           s.saletime AS sale_at, e.eventid AS event_id, e.eventname AS event_name,
           e.starttime AS event_start_at, e.catid AS category_id, c.catname AS category_name,
           c.catgroup AS category_group, v.venueid AS venue_id, v.venuename AS venue_name,
           v.venuecity AS venue_city, v.venuestate AS venue_state, v.venueseats AS venue_seats,
           d.caldate AS sale_date, d.week AS sale_week, d.year AS sale_year,
           d.holiday AS is_holiday
    FROM ticket_sales s
    LEFT JOIN showings e ON s.eventid = e.eventid
    LEFT JOIN categories c ON e.catid = c.catid
    LEFT JOIN venues v ON e.venueid = v.venueid
    LEFT JOIN calendar_days d ON s.dateid = d.dateid
),
buyers AS (
    SELECT buyer_id, count(*) AS total_purchases, sum(price_paid) AS total_spent,
           round(avg(price_paid), 6) AS avg_order_value,
           min(sale_at) AS first_purchase_at, max(sale_at) AS last_purchase_at
    FROM enriched GROUP BY buyer_id
),
sellers AS (
    SELECT seller_id, count(*) AS total_sales, sum(net_revenue) AS total_earned
    FROM enriched GROUP BY seller_id
),
lists AS (
    SELECT sellerid AS seller_id, count(*) AS total_listings,
           sum(totalprice) AS total_listed_value,
           round(avg(priceperticket), 6) AS avg_ticket_price
    FROM listings GROUP BY sellerid
),
user_stats AS (
    SELECT u.userid AS user_id, u.username, u.firstname AS first_name, u.lastname AS last_name,
           u.city, u.state, u.likesports AS likes_sports, u.likeconcerts AS likes_concerts,
           u.liketheatre AS likes_theatre, u.likebroadway AS likes_broadway,
           u.likemusicals AS likes_musicals,
           coalesce(b.total_purchases, 0) AS total_purchases,
           coalesce(b.total_spent, 0) AS total_spent,
           coalesce(b.avg_order_value, 0) AS avg_order_value,
           b.first_purchase_at, b.last_purchase_at,
           coalesce(s.total_sales, 0) AS total_sales,
           coalesce(s.total_earned, 0) AS total_earned,
           coalesce(l.total_listings, 0) AS total_listings,
           coalesce(l.total_listed_value, 0) AS total_listed_value,
           coalesce(l.avg_ticket_price, 0) AS avg_ticket_price
    FROM members u
    LEFT JOIN buyers b ON u.userid = b.buyer_id
    LEFT JOIN sellers s ON u.userid = s.seller_id
    LEFT JOIN lists l ON u.userid = l.seller_id
),
segments AS (
    SELECT user_id, username, city, state, total_purchases, total_spent, avg_order_value,
           total_sales, total_earned, total_listings,
           CASE WHEN total_spent >= 500 THEN 'VIP' WHEN total_spent >= 200 THEN 'Regular'
                WHEN total_spent > 0 THEN 'Occasional' ELSE 'Inactive' END AS buyer_segment,
           CASE WHEN total_listings >= 5 THEN 'Power Seller'
                WHEN total_listings >= 2 THEN 'Active Seller'
                WHEN total_listings = 1 THEN 'New Seller' ELSE 'Buyer Only' END AS seller_segment,
           CASE WHEN likes_sports THEN 'Sports' WHEN likes_concerts THEN 'Concerts'
                WHEN likes_theatre OR likes_broadway OR likes_musicals THEN 'Shows'
                ELSE 'General' END AS interest_segment
    FROM user_stats
),
fct_sales AS (
    SELECT md5(coalesce(CAST(sale_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS fct_sale_sk, *
    FROM enriched
),
stg_sales AS (
    SELECT salesid AS sale_id, listid AS listing_id, sellerid AS seller_id, buyerid AS buyer_id,
           eventid AS event_id, dateid AS date_id, qtysold AS quantity_sold,
           pricepaid AS price_paid, commission, saletime AS sale_at
    FROM ticket_sales
),
stg_users AS (
    SELECT userid AS user_id, username, firstname AS first_name, lastname AS last_name, city, state,
           email, phone, likesports AS likes_sports, liketheatre AS likes_theatre,
           likeconcerts AS likes_concerts, likejazz AS likes_jazz, likeclassical AS likes_classical,
           likeopera AS likes_opera, likerock AS likes_rock, likevegas AS likes_vegas,
           likebroadway AS likes_broadway, likemusicals AS likes_musicals
    FROM members
),
stg_events AS (
    SELECT eventid AS event_id, venueid AS venue_id, catid AS category_id, dateid AS date_id,
           eventname AS event_name, starttime AS start_at
    FROM showings
),
stg_venues AS (
    SELECT venueid AS venue_id, venuename AS venue_name, venuecity AS city, venuestate AS state,
           venueseats AS seats
    FROM venues
),
stg_listings AS (
    SELECT listid AS listing_id, sellerid AS seller_id, eventid AS event_id, dateid AS date_id,
           numtickets AS num_tickets, priceperticket AS price_per_ticket, totalprice AS total_price,
           listtime AS listed_at
    FROM listings
),
stg_categories AS (
    SELECT catid AS category_id, catgroup AS category_group, catname AS category_name,
           catdesc AS category_description
    FROM categories
),
stg_dates AS (
    SELECT dateid AS date_id, caldate AS date, day, week, month, qtr AS quarter, year,
           holiday AS is_holiday
    FROM calendar_days
),
int_sales_enriched AS (SELECT * FROM enriched),
int_user_stats AS (SELECT * FROM user_stats),
dim_users AS (
    SELECT user_id, first_name, last_name, city, likes_sports, likes_concerts, likes_theatre,
           likes_broadway, likes_musicals, total_purchases, total_spent, avg_order_value,
           first_purchase_at, last_purchase_at, total_sales, total_earned, total_listings,
           total_listed_value, avg_ticket_price
    FROM user_stats
),
mart_sales_by_category AS (
    SELECT sale_year, sale_week, category_group, category_name,
           count(DISTINCT sale_id) AS total_sales, sum(quantity_sold) AS total_tickets_sold,
           sum(price_paid) AS gross_revenue, sum(commission) AS total_commission,
           sum(net_revenue) AS net_revenue, round(avg(price_paid), 6) AS avg_sale_value
    FROM fct_sales
    GROUP BY sale_year, sale_week, category_group, category_name
),
mart_top_events AS (
    SELECT event_id, event_name, category_name, category_group, venue_name, venue_city, sale_year,
           count(DISTINCT sale_id) AS total_sales, sum(quantity_sold) AS total_tickets_sold,
           sum(price_paid) AS gross_revenue, sum(net_revenue) AS net_revenue,
           round(avg(price_paid), 6) AS avg_sale_price,
           CASE WHEN sum(quantity_sold) = 0 THEN 0
                ELSE sum(net_revenue)::DOUBLE / sum(quantity_sold)::DOUBLE END AS revenue_per_ticket
    FROM enriched
    GROUP BY event_id, event_name, category_name, category_group, venue_name, venue_city, sale_year
),
mart_venue_performance AS (
    SELECT venue_id, venue_name, venue_city, venue_state, venue_seats,
           count(DISTINCT event_id) AS total_events, count(DISTINCT sale_id) AS total_sales,
           sum(quantity_sold) AS total_tickets_sold, sum(net_revenue) AS total_net_revenue,
           round(avg(net_revenue), 6) AS avg_sale_revenue,
           CASE WHEN sum(venue_seats) = 0 THEN 0
                ELSE sum(quantity_sold)::DOUBLE / sum(venue_seats)::DOUBLE END AS avg_seat_fill_rate
    FROM enriched
    WHERE venue_id IS NOT NULL
    GROUP BY venue_id, venue_name, venue_city, venue_state, venue_seats
),
mart_user_segments AS (SELECT * FROM segments)
SELECT model, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'buyer_id' AS column_name, count(*) FILTER (WHERE buyer_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'price_paid' AS column_name, count(*) FILTER (WHERE price_paid IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'quantity_sold' AS column_name, count(*) FILTER (WHERE quantity_sold IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_users' AS model, 'not_null' AS check_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM stg_users
UNION ALL
SELECT 'stg_users' AS model, 'not_null' AS check_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS failures FROM stg_users
UNION ALL
SELECT 'stg_events' AS model, 'not_null' AS check_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_events' AS model, 'not_null' AS check_name, 'venue_id' AS column_name, count(*) FILTER (WHERE venue_id IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_events' AS model, 'not_null' AS check_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_venues' AS model, 'not_null' AS check_name, 'venue_id' AS column_name, count(*) FILTER (WHERE venue_id IS NULL) AS failures FROM stg_venues
UNION ALL
SELECT 'stg_venues' AS model, 'not_null' AS check_name, 'venue_name' AS column_name, count(*) FILTER (WHERE venue_name IS NULL) AS failures FROM stg_venues
UNION ALL
SELECT 'stg_listings' AS model, 'not_null' AS check_name, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM stg_listings
UNION ALL
SELECT 'stg_listings' AS model, 'not_null' AS check_name, 'num_tickets' AS column_name, count(*) FILTER (WHERE num_tickets IS NULL) AS failures FROM stg_listings
UNION ALL
SELECT 'stg_listings' AS model, 'not_null' AS check_name, 'price_per_ticket' AS column_name, count(*) FILTER (WHERE price_per_ticket IS NULL) AS failures FROM stg_listings
UNION ALL
SELECT 'stg_categories' AS model, 'not_null' AS check_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS failures FROM stg_categories
UNION ALL
SELECT 'stg_categories' AS model, 'not_null' AS check_name, 'category_group' AS column_name, count(*) FILTER (WHERE category_group IS NULL) AS failures FROM stg_categories
UNION ALL
SELECT 'stg_dates' AS model, 'not_null' AS check_name, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS failures FROM stg_dates
UNION ALL
SELECT 'stg_dates' AS model, 'not_null' AS check_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures FROM stg_dates
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'buyer_id' AS column_name, count(*) FILTER (WHERE buyer_id IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'price_paid' AS column_name, count(*) FILTER (WHERE price_paid IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'net_revenue' AS column_name, count(*) FILTER (WHERE net_revenue IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'commission_rate' AS column_name, count(*) FILTER (WHERE commission_rate IS NULL) AS failures FROM int_sales_enriched
UNION ALL
SELECT 'int_user_stats' AS model, 'not_null' AS check_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM int_user_stats
UNION ALL
SELECT 'int_user_stats' AS model, 'not_null' AS check_name, 'username' AS column_name, count(*) FILTER (WHERE username IS NULL) AS failures FROM int_user_stats
UNION ALL
SELECT 'int_user_stats' AS model, 'not_null' AS check_name, 'total_purchases' AS column_name, count(*) FILTER (WHERE total_purchases IS NULL) AS failures FROM int_user_stats
UNION ALL
SELECT 'int_user_stats' AS model, 'not_null' AS check_name, 'total_spent' AS column_name, count(*) FILTER (WHERE total_spent IS NULL) AS failures FROM int_user_stats
UNION ALL
SELECT 'int_user_stats' AS model, 'not_null' AS check_name, 'total_listings' AS column_name, count(*) FILTER (WHERE total_listings IS NULL) AS failures FROM int_user_stats
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'fct_sale_sk' AS column_name, count(*) FILTER (WHERE fct_sale_sk IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'buyer_id' AS column_name, count(*) FILTER (WHERE buyer_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'price_paid' AS column_name, count(*) FILTER (WHERE price_paid IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'net_revenue' AS column_name, count(*) FILTER (WHERE net_revenue IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'dim_users' AS model, 'not_null' AS check_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM dim_users
UNION ALL
SELECT 'dim_users' AS model, 'not_null' AS check_name, 'total_purchases' AS column_name, count(*) FILTER (WHERE total_purchases IS NULL) AS failures FROM dim_users
UNION ALL
SELECT 'dim_users' AS model, 'not_null' AS check_name, 'total_spent' AS column_name, count(*) FILTER (WHERE total_spent IS NULL) AS failures FROM dim_users
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS check_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS check_name, 'sale_year' AS column_name, count(*) FILTER (WHERE sale_year IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS check_name, 'gross_revenue' AS column_name, count(*) FILTER (WHERE gross_revenue IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS check_name, 'net_revenue' AS column_name, count(*) FILTER (WHERE net_revenue IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_top_events' AS model, 'not_null' AS check_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM mart_top_events
UNION ALL
SELECT 'mart_top_events' AS model, 'not_null' AS check_name, 'event_name' AS column_name, count(*) FILTER (WHERE event_name IS NULL) AS failures FROM mart_top_events
UNION ALL
SELECT 'mart_venue_performance' AS model, 'not_null' AS check_name, 'venue_id' AS column_name, count(*) FILTER (WHERE venue_id IS NULL) AS failures FROM mart_venue_performance
UNION ALL
SELECT 'mart_venue_performance' AS model, 'not_null' AS check_name, 'venue_name' AS column_name, count(*) FILTER (WHERE venue_name IS NULL) AS failures FROM mart_venue_performance
UNION ALL
SELECT 'mart_user_segments' AS model, 'not_null' AS check_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM mart_user_segments
UNION ALL
SELECT 'mart_user_segments' AS model, 'not_null' AS check_name, 'buyer_segment' AS column_name, count(*) FILTER (WHERE buyer_segment IS NULL) AS failures FROM mart_user_segments
UNION ALL
SELECT 'mart_user_segments' AS model, 'not_null' AS check_name, 'seller_segment' AS column_name, count(*) FILTER (WHERE seller_segment IS NULL) AS failures FROM mart_user_segments
UNION ALL
SELECT 'mart_user_segments' AS model, 'not_null' AS check_name, 'interest_segment' AS column_name, count(*) FILTER (WHERE interest_segment IS NULL) AS failures FROM mart_user_segments
UNION ALL
SELECT 'stg_sales' AS model, 'unique' AS check_name, 'sale_id' AS column_name, (SELECT count(*) FROM (SELECT sale_id FROM stg_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_users' AS model, 'unique' AS check_name, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_events' AS model, 'unique' AS check_name, 'event_id' AS column_name, (SELECT count(*) FROM (SELECT event_id FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_venues' AS model, 'unique' AS check_name, 'venue_id' AS column_name, (SELECT count(*) FROM (SELECT venue_id FROM stg_venues WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_listings' AS model, 'unique' AS check_name, 'listing_id' AS column_name, (SELECT count(*) FROM (SELECT listing_id FROM stg_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_categories' AS model, 'unique' AS check_name, 'category_id' AS column_name, (SELECT count(*) FROM (SELECT category_id FROM stg_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_dates' AS model, 'unique' AS check_name, 'date_id' AS column_name, (SELECT count(*) FROM (SELECT date_id FROM stg_dates WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1))
UNION ALL
SELECT 'int_sales_enriched' AS model, 'unique' AS check_name, 'sale_id' AS column_name, (SELECT count(*) FROM (SELECT sale_id FROM int_sales_enriched WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1))
UNION ALL
SELECT 'int_user_stats' AS model, 'unique' AS check_name, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM int_user_stats WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
UNION ALL
SELECT 'fct_sales' AS model, 'unique' AS check_name, 'fct_sale_sk' AS column_name, (SELECT count(*) FROM (SELECT fct_sale_sk FROM fct_sales WHERE fct_sale_sk IS NOT NULL GROUP BY fct_sale_sk HAVING count(*) > 1))
UNION ALL
SELECT 'fct_sales' AS model, 'unique' AS check_name, 'sale_id' AS column_name, (SELECT count(*) FROM (SELECT sale_id FROM fct_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_users' AS model, 'unique' AS check_name, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
UNION ALL
SELECT 'mart_venue_performance' AS model, 'unique' AS check_name, 'venue_id' AS column_name, (SELECT count(*) FROM (SELECT venue_id FROM mart_venue_performance WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1))
UNION ALL
SELECT 'mart_user_segments' AS model, 'unique' AS check_name, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM mart_user_segments WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_categories' AS model, 'accepted_values' AS check_name, 'category_group' AS column_name, (SELECT count(DISTINCT category_group) FROM stg_categories WHERE category_group NOT IN ('Sports', 'Shows', 'Concerts'))
UNION ALL
SELECT 'fct_sales' AS model, 'accepted_values' AS check_name, 'category_group' AS column_name, (SELECT count(DISTINCT category_group) FROM fct_sales WHERE category_group NOT IN ('Sports', 'Shows', 'Concerts'))
UNION ALL
SELECT 'mart_user_segments' AS model, 'accepted_values' AS check_name, 'buyer_segment' AS column_name, (SELECT count(DISTINCT buyer_segment) FROM mart_user_segments WHERE buyer_segment NOT IN ('VIP', 'Regular', 'Occasional', 'Inactive'))
UNION ALL
SELECT 'mart_user_segments' AS model, 'accepted_values' AS check_name, 'seller_segment' AS column_name, (SELECT count(DISTINCT seller_segment) FROM mart_user_segments WHERE seller_segment NOT IN ('Power Seller', 'Active Seller', 'New Seller', 'Buyer Only'))
UNION ALL
SELECT 'mart_user_segments' AS model, 'accepted_values' AS check_name, 'interest_segment' AS column_name, (SELECT count(DISTINCT interest_segment) FROM mart_user_segments WHERE interest_segment NOT IN ('Sports', 'Concerts', 'Shows', 'General'))
UNION ALL
SELECT 'fct_sales' AS model, 'relationships' AS check_name, 'buyer_id' AS column_name, (SELECT count(*) FROM fct_sales x WHERE x.buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_users p WHERE p.user_id = x.buyer_id))
UNION ALL
SELECT 'fct_sales' AS model, 'relationships' AS check_name, 'seller_id' AS column_name, (SELECT count(*) FROM fct_sales x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_users p WHERE p.user_id = x.seller_id))
UNION ALL
SELECT 'int_sales_enriched' AS model, 'is_positive' AS check_name, 'price_paid' AS column_name, count(*) FILTER (WHERE price_paid <= 0) FROM int_sales_enriched
UNION ALL
SELECT 'int_sales_enriched' AS model, 'is_positive' AS check_name, 'net_revenue' AS column_name, count(*) FILTER (WHERE net_revenue <= 0) FROM int_sales_enriched
UNION ALL
SELECT 'fct_sales' AS model, 'is_positive' AS check_name, 'price_paid' AS column_name, count(*) FILTER (WHERE price_paid <= 0) FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'is_positive' AS check_name, 'net_revenue' AS column_name, count(*) FILTER (WHERE net_revenue <= 0) FROM fct_sales
UNION ALL
SELECT 'mart_top_events' AS model, 'is_positive' AS check_name, 'gross_revenue' AS column_name, count(*) FILTER (WHERE gross_revenue <= 0) FROM mart_top_events
UNION ALL
SELECT 'mart_top_events' AS model, 'is_positive' AS check_name, 'net_revenue' AS column_name, count(*) FILTER (WHERE net_revenue <= 0) FROM mart_top_events
UNION ALL
SELECT 'mart_top_events' AS model, 'is_positive' AS check_name, 'total_tickets_sold' AS column_name, count(*) FILTER (WHERE total_tickets_sold <= 0) FROM mart_top_events
UNION ALL
SELECT 'mart_venue_performance' AS model, 'is_positive' AS check_name, 'total_net_revenue' AS column_name, count(*) FILTER (WHERE total_net_revenue <= 0) FROM mart_venue_performance
UNION ALL
SELECT 'fct_sales' AS model, 'assert_positive_revenue' AS check_name, CAST(NULL AS VARCHAR) AS column_name, count(*) FILTER (WHERE net_revenue < 0) FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'assert_commission_less_than_price' AS check_name, CAST(NULL AS VARCHAR) AS column_name, count(*) FILTER (WHERE commission >= price_paid) FROM fct_sales
)
WHERE model LIKE 'int_%'
