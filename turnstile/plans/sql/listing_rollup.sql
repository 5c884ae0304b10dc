-- Listing totals per seller.
SELECT sellerid AS seller_id, count(*) AS total_listings, sum(totalprice) AS total_listed_value,
       round(avg(priceperticket), 6) AS avg_ticket_price
FROM listings GROUP BY sellerid
