-- Staged listings.
SELECT listid AS listing_id, sellerid AS seller_id, eventid AS event_id, dateid AS date_id,
       numtickets AS num_tickets, priceperticket AS price_per_ticket, totalprice AS total_price,
       listtime AS listed_at
FROM listings
