-- Hourly lines and revenue of kept lines, lines loaded over 48 hours late counted apart.
WITH kept AS ({kept_lines}),
h AS (
  SELECT date_trunc('hour', invoice_ts) AS window_start,
         epoch_us(loaded_at) - epoch_us(invoice_ts) > 172800000000 AS late, amount
  FROM kept WHERE invoice_ts IS NOT NULL
)
SELECT window_start, count(*) FILTER (WHERE NOT late) AS lines,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28, 9))) FILTER (WHERE NOT late) AS DOUBLE), 0.0) AS revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM h GROUP BY window_start ORDER BY window_start
