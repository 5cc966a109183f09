-- The ten countries with the most revenue and their share within those ten.
WITH clean AS ({clean_lines}),
per AS (
  SELECT country, CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue,
         count(DISTINCT customer_id) AS customers
  FROM clean WHERE country IS NOT NULL GROUP BY country
  ORDER BY revenue DESC, country LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue, customers,
       round_even(100 * revenue / sum(revenue) OVER () * 10, 0) / 10 AS share_pct
FROM per ORDER BY rank
