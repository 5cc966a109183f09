-- Per column of order_lines: position, type, rows, non-null and null counts.
WITH c AS (
  SELECT count(*) AS n, count(invoice_no) AS c1, count(stock_code) AS c2, count(description) AS c3,
         count(quantity) AS c4, count(invoice_ts) AS c5, count(unit_price) AS c6, count(customer_id) AS c7,
         count(country) AS c8, count(loaded_at) AS c9
  FROM order_lines
)
SELECT CAST(p AS INTEGER) AS position, name AS column_name, t AS data_type, n AS rows, nn AS non_null,
       n - nn AS nulls
FROM c, LATERAL (VALUES
  (1, 'invoice_no', 'string', c1), (2, 'stock_code', 'string', c2), (3, 'description', 'string', c3),
  (4, 'quantity', 'bigint', c4), (5, 'invoice_ts', 'timestamp_ntz', c5), (6, 'unit_price', 'double', c6),
  (7, 'customer_id', 'string', c7), (8, 'country', 'string', c8), (9, 'loaded_at', 'timestamp_ntz', c9)
) v(p, name, t, nn)
ORDER BY position
