-- Per segment: count, mean R, F, M (1 dp) and size relative to the largest segment.
WITH rfm AS ({rfm_table}),
per AS (
  SELECT segment, count(*) AS customers,
         round_even(avg(recency) * 10, 0) / 10 AS avg_recency,
         round_even(avg(frequency) * 10, 0) / 10 AS avg_frequency,
         round_even(avg(monetary) * 10, 0) / 10 AS avg_monetary
  FROM rfm GROUP BY segment
)
SELECT *, CAST(customers AS DOUBLE) / max(customers) OVER () AS relative_size FROM per
