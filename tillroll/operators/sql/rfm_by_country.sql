-- RFM scores within each country; one snapshot for all countries.
WITH clean AS ({clean_lines}),
snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS snapshot FROM clean),
per AS (
  SELECT country, customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice_no) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(28, 9))) AS DOUBLE) AS monetary
  FROM clean WHERE country IS NOT NULL GROUP BY country, customer_id HAVING max(invoice_ts) IS NOT NULL
),
m AS (
  SELECT country, customer_id,
         CAST(floor((epoch_us(snapshot) - epoch_us(last_ts)) / 86400000000.0) AS INTEGER) AS recency,
         frequency, monetary
  FROM per, snap
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY country) AS n,
         rank() OVER (PARTITION BY country ORDER BY recency) AS pr,
         row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) AS pf,
         rank() OVER (PARTITION BY country ORDER BY monetary) AS pm
  FROM m
),
scored AS (
  SELECT country, customer_id, recency, frequency, monetary,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (pr - 1) / (n - 1))) END AS INTEGER) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (pf - 1) / (n - 1))) END AS INTEGER) AS f_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (pm - 1) / (n - 1))) END AS INTEGER) AS m_score
  FROM ranked
)
SELECT *, r_score + f_score + m_score AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 12 AND r_score >= 4 THEN 'Champion'
            WHEN r_score + f_score + m_score >= 10 OR (r_score >= 4 AND f_score >= 3) THEN 'Loyal'
            WHEN r_score + f_score + m_score >= 8 OR (r_score >= 3 AND f_score >= 2 AND m_score >= 2) THEN 'Potential'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score = 1 THEN 'Lost'
            ELSE 'New' END AS segment
FROM scored
