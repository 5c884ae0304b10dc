-- Fact buyers and sellers that are not in the user dimension.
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
)
SELECT 'buyer_id' AS column_name, f.sale_id, f.buyer_id AS orphan_id
FROM enriched f
WHERE f.buyer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_stats u WHERE u.user_id = f.buyer_id)
UNION ALL
SELECT 'seller_id', f.sale_id, f.seller_id
FROM enriched f
WHERE f.seller_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_stats u WHERE u.user_id = f.seller_id)
