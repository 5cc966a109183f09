-- Revenue contribution per segment.
WITH rfm AS ({rfm_table}),
per AS (
  SELECT segment, count(*) AS customers,
         round_even(CAST(sum(CAST(monetary AS DECIMAL(28, 9))) AS DOUBLE) * 100, 0) / 100 AS revenue,
         round_even(avg(monetary) * 100, 0) / 100 AS avg_monetary,
         round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
         round_even(avg(recency) * 100, 0) / 100 AS avg_recency
  FROM rfm GROUP BY segment
)
SELECT *, round_even(100.0 * customers / sum(customers) OVER () * 10, 0) / 10 AS customer_pct,
       round_even(100.0 * revenue / sum(revenue) OVER () * 10, 0) / 10 AS revenue_pct
FROM per ORDER BY revenue DESC, segment
