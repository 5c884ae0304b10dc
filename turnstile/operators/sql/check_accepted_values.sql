-- Values outside the accepted lists, with their row counts.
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
SELECT 'stg_categories' AS model, 'category_group' AS column_name, CAST(category_group AS VARCHAR) AS value, count(*) AS occurrences FROM stg_categories WHERE category_group IS NOT NULL AND category_group NOT IN ('Sports', 'Shows', 'Concerts') GROUP BY category_group
UNION ALL
SELECT 'fct_sales' AS model, 'category_group' AS column_name, CAST(category_group AS VARCHAR) AS value, count(*) AS occurrences FROM fct_sales WHERE category_group IS NOT NULL AND category_group NOT IN ('Sports', 'Shows', 'Concerts') GROUP BY category_group
UNION ALL
SELECT 'mart_user_segments' AS model, 'buyer_segment' AS column_name, CAST(buyer_segment AS VARCHAR) AS value, count(*) AS occurrences FROM mart_user_segments WHERE buyer_segment IS NOT NULL AND buyer_segment NOT IN ('VIP', 'Regular', 'Occasional', 'Inactive') GROUP BY buyer_segment
UNION ALL
SELECT 'mart_user_segments' AS model, 'seller_segment' AS column_name, CAST(seller_segment AS VARCHAR) AS value, count(*) AS occurrences FROM mart_user_segments WHERE seller_segment IS NOT NULL AND seller_segment NOT IN ('Power Seller', 'Active Seller', 'New Seller', 'Buyer Only') GROUP BY seller_segment
UNION ALL
SELECT 'mart_user_segments' AS model, 'interest_segment' AS column_name, CAST(interest_segment AS VARCHAR) AS value, count(*) AS occurrences FROM mart_user_segments WHERE interest_segment IS NOT NULL AND interest_segment NOT IN ('Sports', 'Concerts', 'Shows', 'General') GROUP BY interest_segment
