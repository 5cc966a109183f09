-- Months tied for the most active customers.
WITH clean AS ({clean_lines}),
m AS (
  SELECT year_month, count(DISTINCT customer_id) AS customers,
         CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue
  FROM clean WHERE year_month IS NOT NULL GROUP BY year_month
)
SELECT year_month, customers, revenue FROM m WHERE customers = (SELECT max(customers) FROM m) ORDER BY year_month
