-- Age of the newest sale and listing at 2026-07-01 06:00 against 25 h / 48 h limits.
WITH newest AS (
    SELECT 'ticket_sales' AS source, 'saletime' AS column_name, max(saletime) AS newest
    FROM ticket_sales
    UNION ALL
    SELECT 'listings', 'listtime', max(listtime) FROM listings
)
SELECT source, column_name, newest,
       epoch_us(TIMESTAMP '2026-07-01 06:00:00') / 3600000000.0
           - epoch_us(newest) / 3600000000.0 AS age_hours,
       CASE WHEN newest IS NULL
                 OR epoch_us(TIMESTAMP '2026-07-01 06:00:00') - epoch_us(newest) > 48 * 3600000000
            THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-07-01 06:00:00') - epoch_us(newest) > 25 * 3600000000
            THEN 'warn' ELSE 'pass' END AS status
FROM newest
