-- Carted products that no later payment of the session and no later removal follows.
WITH item AS (
  SELECT session_id, stock_code, max(event_ts) AS carted_at FROM site_events
  WHERE event_type = 'cart' AND stock_code IS NOT NULL GROUP BY ALL
), person AS (
  SELECT session_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id FROM site_events GROUP BY ALL
)
SELECT i.session_id, i.stock_code, i.carted_at, p.customer_id,
       EXISTS (SELECT 1 FROM site_events e WHERE e.session_id = i.session_id AND e.event_type = 'checkout' AND e.event_ts > i.carted_at)
         AS reached_checkout
FROM item i JOIN person p USING (session_id)
WHERE NOT EXISTS (
  SELECT 1 FROM site_events e WHERE e.session_id = i.session_id AND e.event_ts > i.carted_at
    AND (e.event_type = 'pay' OR (e.event_type = 'remove_cart' AND e.stock_code = i.stock_code)))
