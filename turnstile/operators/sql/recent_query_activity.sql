-- The 50 newest statements of non-system users.
SELECT query_id, status, start_time,
       CAST(round(CAST(elapsed_time AS DECIMAL(38, 6)) / 1000000, 2) AS DECIMAL(38, 2)) AS elapsed_sec,
       substring(query_text, 1, 200) AS query_text
FROM query_history
WHERE user_id > 1
ORDER BY start_time DESC, query_id ASC
LIMIT 50
