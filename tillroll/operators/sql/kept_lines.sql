-- Lines passing the row-level rules (no percentile trim), normalized.
SELECT coalesce(invoice_no, '') AS invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id, country, loaded_at,
       quantity * unit_price AS amount,
       strftime(invoice_ts, '%Y-%m') AS year_month,
       dayname(invoice_ts) AS day_of_week,
       CAST(hour(invoice_ts) AS INTEGER) AS hour
FROM order_lines
WHERE customer_id IS NOT NULL
  AND NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND quantity > 0
  AND unit_price > 0
  AND lower(CAST(unit_price AS VARCHAR)) <> 'nan'
