-- Users per month by their buyer segments at its start and at its end.
WITH bought AS (
    SELECT s.buyerid AS user_id, date_trunc('month', s.saletime)::DATE AS month, s.pricepaid
    FROM ticket_sales s LEFT JOIN showings e ON s.eventid = e.eventid
    WHERE s.saletime IS NOT NULL
), monthly AS (
    SELECT user_id, month, sum(pricepaid) AS spent FROM bought GROUP BY user_id, month
), months AS (
    SELECT unnest(generate_series((SELECT min(month) FROM bought), (SELECT max(month) FROM bought),
                                  INTERVAL 1 MONTH))::DATE AS month
), totals AS (
    SELECT m.month, u.userid,
           sum(coalesce(b.spent, 0)) OVER (PARTITION BY u.userid ORDER BY m.month) AS total,
           coalesce(b.spent, 0) AS spent
    FROM months m CROSS JOIN (SELECT DISTINCT userid FROM members) u
    LEFT JOIN monthly b ON b.user_id = u.userid AND b.month = m.month
), labelled AS (
    SELECT month,
           CASE WHEN total - spent >= 500 THEN 'VIP' WHEN total - spent >= 200 THEN 'Regular'
                WHEN total - spent > 0 THEN 'Occasional' ELSE 'Inactive' END AS segment_before,
           CASE WHEN total >= 500 THEN 'VIP' WHEN total >= 200 THEN 'Regular'
                WHEN total > 0 THEN 'Occasional' ELSE 'Inactive' END AS segment_after
    FROM totals
)
SELECT month, segment_before, segment_after, count(*) AS users
FROM labelled GROUP BY month, segment_before, segment_after
