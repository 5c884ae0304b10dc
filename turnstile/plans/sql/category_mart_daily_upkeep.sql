-- Rows of the category mart that each daily load adds or changes: the mart is computed anew for each load.
WITH entered AS (
    SELECT a.load_at, d.year AS sale_year, d.week AS sale_week, c.catgroup AS category_group, c.catname AS category_name,
           s.salesid, s.qtysold, s.pricepaid, s.commission
    FROM ticket_sales s
    JOIN (SELECT salesid, CASE WHEN arrived_at <= date_trunc('day', arrived_at) + INTERVAL 6 HOUR
                               THEN date_trunc('day', arrived_at) + INTERVAL 6 HOUR
                               ELSE date_trunc('day', arrived_at) + INTERVAL 30 HOUR END AS load_at
          FROM sale_arrivals) a ON a.salesid = s.salesid
    LEFT JOIN showings e ON s.eventid = e.eventid
    LEFT JOIN categories c ON e.catid = c.catid
    LEFT JOIN calendar_days d ON s.dateid = d.dateid
), loads AS (
    SELECT DISTINCT load_at, sale_year, sale_week, category_group, category_name FROM entered
), mart AS (
    SELECT l.load_at, l.sale_year, l.sale_week, l.category_group, l.category_name,
           count(DISTINCT r.salesid) AS total_sales, sum(r.qtysold) AS total_tickets_sold,
           sum(r.pricepaid) AS gross_revenue, sum(r.commission) AS total_commission,
           sum(r.pricepaid - r.commission) AS net_revenue, round(avg(r.pricepaid), 6) AS avg_sale_value
    FROM loads l
    JOIN entered r ON coalesce(r.sale_year, -1) = coalesce(l.sale_year, -1)
                  AND coalesce(r.sale_week, -1) = coalesce(l.sale_week, -1)
                  AND coalesce(r.category_group, '?') = coalesce(l.category_group, '?')
                  AND coalesce(r.category_name, '?') = coalesce(l.category_name, '?')
                  AND r.load_at <= l.load_at
    GROUP BY ALL
), compared AS (
    SELECT *, lag((total_sales, total_tickets_sold, gross_revenue, total_commission, net_revenue, avg_sale_value))
              OVER (PARTITION BY sale_year, sale_week, category_group, category_name ORDER BY load_at) AS former
    FROM mart
)
SELECT * EXCLUDE (former) FROM compared
WHERE former IS DISTINCT FROM (total_sales, total_tickets_sold, gross_revenue, total_commission, net_revenue, avg_sale_value)
