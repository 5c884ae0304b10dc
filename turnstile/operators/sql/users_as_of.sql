-- The user versions valid at 2026-04-15 00:00.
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
)
SELECT user_id, username, first_name, last_name, city, state, email, phone, likes_sports,
       likes_theatre, likes_concerts, likes_jazz, likes_classical, likes_opera, likes_rock,
       likes_vegas, likes_broadway, likes_musicals, valid_from
FROM history
WHERE valid_from <= TIMESTAMP '2026-04-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-04-15 00:00:00' < valid_to)
