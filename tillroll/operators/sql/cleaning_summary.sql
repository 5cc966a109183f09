-- One-row summary of cleaning.
WITH clean AS ({clean_lines}),
raw AS (SELECT count(*) AS n FROM order_lines),
c AS (
  SELECT count(*) AS clean_count, count(DISTINCT customer_id) AS unique_customers,
         count(DISTINCT stock_code) AS unique_products,
         CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS total_revenue,
         CAST(min(invoice_ts) AS DATE) AS first_date, CAST(max(invoice_ts) AS DATE) AS last_date
  FROM clean
)
SELECT raw.n AS original_count, c.clean_count, raw.n - c.clean_count AS removed_count,
       round_even(100.0 * (raw.n - c.clean_count) / nullif(raw.n, 0) * 10, 0) / 10 AS removal_pct,
       c.unique_customers, c.unique_products, c.total_revenue, c.first_date, c.last_date
FROM raw, c
