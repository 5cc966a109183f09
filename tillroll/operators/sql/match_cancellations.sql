-- Each cancelled line with the latest earlier sale of its customer and product that covers its units.
WITH clean AS ({clean_lines}),
cancelled AS (
  SELECT row_number() OVER () AS line, invoice_no, stock_code, invoice_ts, quantity,
         regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id
  FROM order_lines
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL
    AND starts_with(invoice_no, 'C') AND quantity < 0
), fitting AS (
  SELECT c.line, s.invoice_no, s.invoice_ts,
         row_number() OVER (PARTITION BY c.line ORDER BY s.invoice_ts DESC, s.invoice_no DESC) AS place
  FROM cancelled c JOIN clean s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.invoice_ts < c.invoice_ts AND s.quantity >= -c.quantity
)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.invoice_ts, c.quantity, f.invoice_no AS sale_invoice_no, f.invoice_ts AS sale_ts
FROM cancelled c LEFT JOIN fitting f ON f.line = c.line AND f.place = 1
