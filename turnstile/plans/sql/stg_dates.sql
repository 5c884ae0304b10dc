-- Staged calendar.
SELECT dateid AS date_id, caldate AS date, day, week, month, qtr AS quarter, year,
       holiday AS is_holiday
FROM calendar_days
