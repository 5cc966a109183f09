-- Customers per segment, largest first.
WITH rfm AS ({rfm_table})
SELECT segment, count(*) AS customers FROM rfm GROUP BY segment ORDER BY customers DESC, segment
