-- RFM scores and segments of all customers at each month's end, from the lines before it.
WITH clean_line AS (SELECT * FROM ({clean_lines}) WHERE invoice_ts IS NOT NULL),
month_end AS (
  SELECT unnest(generate_series(date_trunc('month', min(invoice_ts)), date_trunc('month', max(invoice_ts)), INTERVAL 1 MONTH)) AS month
  FROM clean_line
), m AS (
  SELECT strftime(month, '%Y-%m') AS year_month, customer_id,
         CAST(floor((epoch_us(month + INTERVAL 1 MONTH) - epoch_us(max(invoice_ts))) / 86400000000.0) AS INTEGER) AS recency,
         count(DISTINCT invoice_no) AS frequency, CAST(round(sum(CAST(amount AS DECIMAL(28, 9))), 6) AS DOUBLE) AS monetary
  FROM month_end JOIN clean_line ON invoice_ts < month + INTERVAL 1 MONTH GROUP BY month, customer_id
), placed AS (
  SELECT *, greatest(count(*) OVER (PARTITION BY year_month) - 1, 1) AS steps,
         rank() OVER (PARTITION BY year_month ORDER BY recency) - 1 AS pr,
         row_number() OVER (PARTITION BY year_month ORDER BY frequency, customer_id) - 1 AS pf,
         rank() OVER (PARTITION BY year_month ORDER BY monetary) - 1 AS pm
  FROM m
), s AS (
  SELECT *, CAST(6 - greatest(1, ceil(5 * pr / steps)) AS INTEGER) AS r_score,
         CAST(greatest(1, ceil(5 * pf / steps)) AS INTEGER) AS f_score, CAST(greatest(1, ceil(5 * pm / steps)) AS INTEGER) AS m_score
  FROM placed
), named AS (
  SELECT *, r_score + f_score + m_score AS rfm_score,
         CASE WHEN r_score + f_score + m_score >= 12 AND r_score >= 4 THEN 'Champion'
              WHEN r_score + f_score + m_score >= 10 OR (r_score >= 4 AND f_score >= 3) THEN 'Loyal'
              WHEN r_score + f_score + m_score >= 8 OR (r_score >= 3 AND f_score >= 2 AND m_score >= 2) THEN 'Potential'
              WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
              WHEN r_score <= 2 AND f_score = 1 THEN 'Lost'
              ELSE 'New' END AS segment
  FROM s
)
SELECT year_month, customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment,
       lag(segment) OVER (PARTITION BY customer_id ORDER BY year_month) AS previous_segment
FROM named
