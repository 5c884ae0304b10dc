-- Weekly revenue per category group beside the same week a year earlier, with running totals.
WITH sold AS (
    SELECT d.year, d.week, c.catgroup AS category_group, s.pricepaid
    FROM ticket_sales s
    LEFT JOIN showings e ON s.eventid = e.eventid
    LEFT JOIN categories c ON e.catid = c.catid
    JOIN calendar_days d ON s.dateid = d.dateid
), weeks AS (
    SELECT DISTINCT year, week FROM calendar_days
    WHERE year::INT * 100 + week BETWEEN (SELECT min(year::INT * 100 + week) FROM sold)
                                AND (SELECT max(year::INT * 100 + week) FROM sold)
), grid AS (
    SELECT w.year, w.week, g.category_group,
           (SELECT coalesce(sum(s.pricepaid), 0) FROM sold s
            WHERE s.year = w.year AND s.week = w.week
              AND s.category_group IS NOT DISTINCT FROM g.category_group) AS gross_revenue
    FROM weeks w CROSS JOIN (SELECT DISTINCT category_group FROM sold) g
), compared AS (
    SELECT g.*, p.gross_revenue AS last_year_revenue,
           (SELECT sum(t.gross_revenue) FROM grid t
            WHERE t.year = g.year AND t.week <= g.week
              AND t.category_group IS NOT DISTINCT FROM g.category_group) AS year_to_date
    FROM grid g
    LEFT JOIN grid p ON p.year = g.year - 1 AND p.week = g.week
                    AND p.category_group IS NOT DISTINCT FROM g.category_group
)
SELECT year AS sale_year, week AS sale_week, category_group, gross_revenue, last_year_revenue, year_to_date,
       CASE WHEN last_year_revenue = 0 THEN 0.0::DOUBLE
            ELSE (gross_revenue - last_year_revenue)::DOUBLE / last_year_revenue::DOUBLE END AS growth
FROM compared
