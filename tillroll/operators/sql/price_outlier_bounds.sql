-- 1st and 99th interpolated percentiles of unit_price over lines passing rules 1-4.
SELECT count(*) AS rows_in, quantile_cont(unit_price, 0.01) AS low, quantile_cont(unit_price, 0.99) AS high
FROM order_lines
WHERE customer_id IS NOT NULL
  AND NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND quantity > 0 AND unit_price > 0
  AND lower(CAST(unit_price AS VARCHAR)) <> 'nan'
