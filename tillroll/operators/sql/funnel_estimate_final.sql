-- Estimated funnel with one rounding per stage over the chained division.
WITH clean AS ({clean_lines}),
p AS (SELECT CAST(count(DISTINCT customer_id) AS DOUBLE) AS pay FROM clean),
q AS (SELECT pay, pay / CAST(0.38 AS DOUBLE) AS q1 FROM p),
q2 AS (SELECT *, q1 / CAST(0.60 AS DOUBLE) AS q2 FROM q),
q3 AS (SELECT *, q2 / CAST(0.50 AS DOUBLE) AS q3 FROM q2),
q4 AS (SELECT *, q3 / CAST(0.68 AS DOUBLE) AS q4 FROM q3)
SELECT CAST(s.stage_no AS INTEGER) AS stage_no, s.stage,
       CAST(floor(CASE s.stage_no WHEN 1 THEN q4 WHEN 2 THEN q3 WHEN 3 THEN q2 WHEN 4 THEN q1 ELSE pay END)
            AS BIGINT) AS users
FROM q4, (VALUES (1, 'visit'), (2, 'browse'), (3, 'cart'), (4, 'checkout'), (5, 'pay')) s(stage_no, stage)
ORDER BY stage_no
