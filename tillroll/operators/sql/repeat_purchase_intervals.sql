-- Per customer: invoices, days between consecutive ones, and days since the last purchase.
WITH clean AS ({clean_lines}),
invoice AS (
  SELECT customer_id, invoice_no, min(invoice_ts) AS ts, max(invoice_ts) AS last_ts FROM clean WHERE invoice_ts IS NOT NULL GROUP BY ALL
), gap AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_id ORDER BY ts))) / 86400000000.0 AS days FROM invoice
), snap AS (SELECT max(last_ts) + INTERVAL 1 DAY AS snapshot FROM invoice)
SELECT customer_id, count(*) AS invoices, avg(days) AS avg_days, min(days) AS min_days, quantile_cont(days, 0.25) AS p25_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS p75_days, max(days) AS max_days,
       CAST(floor((epoch_us(any_value(snapshot)) - epoch_us(max(last_ts))) / 86400000000.0) AS INTEGER) AS recency
FROM gap, snap GROUP BY customer_id
