-- Monthly customers, orders and revenue per RFM segment.
WITH clean AS ({clean_lines}),
rfm AS ({rfm_table})
SELECT c.year_month, r.segment, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT c.invoice_no) AS orders, CAST(sum(CAST(c.amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue
FROM clean c LEFT JOIN rfm r ON c.customer_id = r.customer_id
WHERE c.year_month IS NOT NULL
GROUP BY ALL
