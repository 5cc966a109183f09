-- Per-customer purchase metrics over the kept lines.
WITH kept AS ({kept_lines})
SELECT customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS monetary
FROM kept GROUP BY customer_id
