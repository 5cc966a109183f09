-- Customers and revenue per month of first purchase and month of sale.
WITH clean AS (SELECT * FROM ({clean_lines}) WHERE invoice_ts IS NOT NULL),
customer AS (
  SELECT customer_id, strftime(min(ts), '%Y-%m') AS cohort_month, date_trunc('month', min(ts)) AS started
  FROM (SELECT customer_id, invoice_ts AS ts FROM clean UNION ALL SELECT customer_id, first_purchase_ts FROM customer_ledger)
  GROUP BY customer_id
), size AS (SELECT cohort_month, count(*) AS cohort_customers FROM customer GROUP BY ALL)
SELECT cohort_month, year_month, CAST(date_diff('month', min(started), min(invoice_ts)) AS INTEGER) AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS customers,
       100 * count(DISTINCT customer_id) / any_value(cohort_customers) AS retention_pct,
       CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue
FROM clean JOIN customer USING (customer_id) JOIN size USING (cohort_month)
GROUP BY cohort_month, year_month
