-- Staged users: the member source under warehouse column names.
SELECT userid AS user_id, username, firstname AS first_name, lastname AS last_name, city, state,
       email, phone, likesports AS likes_sports, liketheatre AS likes_theatre,
       likeconcerts AS likes_concerts, likejazz AS likes_jazz, likeclassical AS likes_classical,
       likeopera AS likes_opera, likerock AS likes_rock, likevegas AS likes_vegas,
       likebroadway AS likes_broadway, likemusicals AS likes_musicals
FROM members
