-- Sales that daily loads at 06:00 miss, per lookback and arrival delay.
WITH timed AS (
    SELECT s.saletime, a.arrived_at,
           CASE WHEN a.arrived_at <= date_trunc('day', a.arrived_at) + INTERVAL 6 HOUR
                THEN date_trunc('day', a.arrived_at) + INTERVAL 6 HOUR
                ELSE date_trunc('day', a.arrived_at) + INTERVAL 30 HOUR END AS load_at
    FROM ticket_sales s JOIN sale_arrivals a USING (salesid)
    WHERE s.saletime <= a.arrived_at
), stored AS (
    SELECT load_at, max(max(saletime)) OVER (
        ORDER BY load_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM timed GROUP BY load_at
), counted AS (
    SELECT l.lookback_days, CAST(floor(epoch(t.arrived_at - t.saletime) / 86400) AS INTEGER) AS delay_days,
           count(*) AS sales,
           count(*) FILTER (WHERE t.saletime <= s.latest - to_days(l.lookback_days)) AS missed
    FROM timed t JOIN stored s USING (load_at)
    CROSS JOIN (VALUES (1), (3), (7), (30)) AS l(lookback_days)
    GROUP BY ALL
)
SELECT lookback_days, delay_days, sales, missed, missed / sales AS missed_share FROM counted
