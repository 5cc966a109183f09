-- Customers per (ledger segment, current segment).
WITH rfm AS ({rfm_table})
SELECT l.last_segment AS previous_segment, r.segment, count(*) AS customers
FROM rfm r LEFT JOIN customer_ledger l ON r.customer_id = l.customer_id
GROUP BY ALL
