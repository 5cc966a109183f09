-- Monthly revenue, orders, customers and revenue per customer.
WITH clean AS ({clean_lines})
SELECT year_month, CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       round_even(CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) / count(DISTINCT customer_id) * 100, 0) / 100
         AS revenue_per_customer
FROM clean WHERE year_month IS NOT NULL
GROUP BY year_month ORDER BY year_month
