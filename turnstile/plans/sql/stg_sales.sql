-- Staged sales: the raw sales source under warehouse column names.
SELECT salesid AS sale_id, listid AS listing_id, sellerid AS seller_id, buyerid AS buyer_id,
       eventid AS event_id, dateid AS date_id, qtysold AS quantity_sold,
       pricepaid AS price_paid, commission, saletime AS sale_at
FROM ticket_sales
