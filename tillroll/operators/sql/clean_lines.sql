-- Clean order lines: the five removal rules, then normalized columns.
-- NaN is tested through text, as isnan() in a filter over Parquet misses NaN in DuckDB 2.0.
WITH eligible AS (
  SELECT * FROM order_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND quantity > 0
    AND unit_price > 0
    AND lower(CAST(unit_price AS VARCHAR)) <> 'nan'
), bounds AS (
  SELECT quantile_cont(unit_price, 0.01) AS low, quantile_cont(unit_price, 0.99) AS high FROM eligible
)
SELECT coalesce(invoice_no, '') AS invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id, country, loaded_at,
       quantity * unit_price AS amount,
       strftime(invoice_ts, '%Y-%m') AS year_month,
       dayname(invoice_ts) AS day_of_week,
       CAST(hour(invoice_ts) AS INTEGER) AS hour
FROM eligible, bounds
WHERE unit_price >= low AND unit_price <= high
