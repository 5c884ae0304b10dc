-- Purchase totals per buyer.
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
)
SELECT buyer_id, count(*) AS total_purchases, sum(price_paid) AS total_spent,
       round(avg(price_paid), 6) AS avg_order_value, min(sale_at) AS first_purchase_at,
       max(sale_at) AS last_purchase_at
FROM enriched GROUP BY buyer_id
