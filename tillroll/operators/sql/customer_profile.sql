-- Ledger, favourite product, visits and abandoned items of every customer known by purchase or visit.
WITH clean_line AS ({clean_lines}),
ledger_now AS ({upsert_customer_ledger}),
cart_left AS ({abandoned_carts}),
favourite AS (
  SELECT customer_id, stock_code, row_number() OVER (
    PARTITION BY customer_id ORDER BY count(DISTINCT invoice_no) DESC, sum(quantity) DESC, stock_code) AS place
  FROM clean_line WHERE stock_code IS NOT NULL GROUP BY customer_id, stock_code
), everyone AS (
  SELECT customer_id FROM ledger_now WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM site_events WHERE customer_id IS NOT NULL
)
SELECT e.customer_id, l.first_purchase_ts, l.last_purchase_ts, l.invoice_count, l.total_spend, l.last_segment AS segment,
       (SELECT max(stock_code) FROM favourite f WHERE f.customer_id = e.customer_id AND place = 1) AS top_product,
       (SELECT count(DISTINCT session_id) FROM site_events s WHERE s.customer_id = e.customer_id) AS visits,
       (SELECT max(event_ts) FROM site_events s WHERE s.customer_id = e.customer_id) AS last_visit_ts,
       (SELECT count(*) FROM cart_left c WHERE c.customer_id = e.customer_id) AS abandoned_items
FROM everyone e LEFT JOIN ledger_now l ON l.customer_id = e.customer_id
