-- Per-country revenue, customers, orders, revenue per customer and share of revenue.
WITH clean AS ({clean_lines}),
per AS (
  SELECT country, CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue,
         count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
  FROM clean WHERE country IS NOT NULL GROUP BY country
)
SELECT country, revenue, customers, orders,
       round_even(revenue / customers * 100, 0) / 100 AS revenue_per_customer,
       round_even(100 * revenue / sum(revenue) OVER () * 100, 0) / 100 AS revenue_pct
FROM per ORDER BY revenue DESC, country
