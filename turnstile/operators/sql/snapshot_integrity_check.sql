-- Users whose history breaks a rule: open versions, overlaps, bad intervals.
WITH staged AS (
SELECT DISTINCT extracted_at, userid AS user_id, username, firstname AS first_name, lastname AS last_name, city, state,
       email, phone, likesports AS likes_sports, liketheatre AS likes_theatre,
       likeconcerts AS likes_concerts, likejazz AS likes_jazz, likeclassical AS likes_classical,
       likeopera AS likes_opera, likerock AS likes_rock, likevegas AS likes_vegas,
       likebroadway AS likes_broadway, likemusicals AS likes_musicals
FROM member_extracts
),
marked AS (
    SELECT *,
           lag(struct_pack(likes_sports, likes_concerts, likes_theatre, likes_broadway,
                           likes_musicals, city, state))
               OVER (PARTITION BY user_id ORDER BY extracted_at) AS prev,
           row_number() OVER (PARTITION BY user_id ORDER BY extracted_at) AS n
    FROM staged
),
starts AS (
    SELECT * FROM marked
    WHERE n = 1 OR prev IS DISTINCT FROM struct_pack(likes_sports, likes_concerts, likes_theatre,
                                                     likes_broadway, likes_musicals, city, state)
),
history AS (
    SELECT user_id, username, first_name, last_name, city, state, email, phone, likes_sports,
           likes_theatre, likes_concerts, likes_jazz, likes_classical, likes_opera, likes_rock,
           likes_vegas, likes_broadway, likes_musicals,
           md5(CAST(user_id AS VARCHAR) || '|' || CAST(extracted_at AS VARCHAR)) AS scd_id,
           extracted_at AS updated_at, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY user_id ORDER BY extracted_at) AS valid_to
    FROM starts
),
per_user AS (
    SELECT user_id,
           count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
           count(*) FILTER (WHERE valid_to <= valid_from) AS bad_intervals
    FROM history GROUP BY user_id
),
pairs AS (
    SELECT a.user_id, count(*) AS overlaps
    FROM history a JOIN history b
      ON a.user_id = b.user_id AND a.scd_id < b.scd_id
     AND (a.valid_to IS NULL OR a.valid_to > a.valid_from)
     AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
     AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
     AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
    GROUP BY a.user_id
)
SELECT p.user_id, p.open_versions, coalesce(o.overlaps, 0) AS overlaps, p.bad_intervals
FROM per_user p LEFT JOIN pairs o USING (user_id)
WHERE p.open_versions <> 1 OR coalesce(o.overlaps, 0) <> 0 OR p.bad_intervals <> 0
