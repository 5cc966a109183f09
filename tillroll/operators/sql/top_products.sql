-- The ten (stock_code, description) pairs with the most revenue.
WITH clean AS ({clean_lines}),
per AS (
  SELECT stock_code, description, CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT invoice_no) AS orders
  FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL
  GROUP BY stock_code, description
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code, description) AS INTEGER) AS rank,
       stock_code, description, revenue, units, orders
FROM per ORDER BY revenue DESC, stock_code, description LIMIT 10
