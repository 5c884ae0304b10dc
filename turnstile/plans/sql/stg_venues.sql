-- Staged venues.
SELECT venueid AS venue_id, venuename AS venue_name, venuecity AS city, venuestate AS state,
       venueseats AS seats
FROM venues
