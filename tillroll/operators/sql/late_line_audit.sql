-- Per invoice month: lines, lines loaded more than a day late, share and longest delay in days.
WITH d AS (
  SELECT strftime(invoice_ts, '%Y-%m') AS year_month, epoch_us(loaded_at) - epoch_us(invoice_ts) AS delay
  FROM order_lines WHERE invoice_ts IS NOT NULL
)
SELECT year_month, count(*) AS lines, count(*) FILTER (WHERE delay > 86400000000) AS late_lines,
       round_even(100.0 * count(*) FILTER (WHERE delay > 86400000000) / count(*) * 10, 0) / 10 AS late_pct,
       CAST(floor(max(delay) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM d GROUP BY year_month
