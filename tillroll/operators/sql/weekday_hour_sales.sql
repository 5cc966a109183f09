-- Lines, orders and revenue per weekday and hour.
WITH clean AS ({clean_lines})
SELECT day_of_week, hour, count(*) AS lines, count(DISTINCT invoice_no) AS orders,
       CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS revenue
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY day_of_week, hour
