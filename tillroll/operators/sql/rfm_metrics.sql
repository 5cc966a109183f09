-- Per customer: last purchase, whole days to the snapshot, distinct invoices, spend.
WITH clean AS ({clean_lines}),
per AS (
  SELECT customer_id, max(invoice_ts) AS last_purchase_ts, count(DISTINCT invoice_no) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS monetary
  FROM clean GROUP BY customer_id HAVING max(invoice_ts) IS NOT NULL
),
snap AS (SELECT max(last_purchase_ts) + INTERVAL 1 DAY AS snapshot FROM per)
SELECT customer_id, last_purchase_ts,
       CAST(floor((epoch_us(snapshot) - epoch_us(last_purchase_ts)) / 86400000000.0) AS INTEGER) AS recency,
       frequency, monetary
FROM per, snap
