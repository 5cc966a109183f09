-- Estimated funnel: paying customers divided upward by the stage rates, rounded down after each stage.
WITH clean AS ({clean_lines}),
p AS (SELECT count(DISTINCT customer_id) AS pay FROM clean),
c AS (SELECT pay, floor(pay / CAST(0.38 AS DOUBLE)) AS checkout FROM p),
k AS (SELECT *, floor(checkout / CAST(0.60 AS DOUBLE)) AS cart FROM c),
b AS (SELECT *, floor(cart / CAST(0.50 AS DOUBLE)) AS browse FROM k),
v AS (SELECT *, floor(browse / CAST(0.68 AS DOUBLE)) AS visit FROM b)
SELECT CAST(s.stage_no AS INTEGER) AS stage_no, s.stage,
       CAST(CASE s.stage_no WHEN 1 THEN visit WHEN 2 THEN browse WHEN 3 THEN cart WHEN 4 THEN checkout ELSE pay END
            AS BIGINT) AS users
FROM v, (VALUES (1, 'visit'), (2, 'browse'), (3, 'cart'), (4, 'checkout'), (5, 'pay')) s(stage_no, stage)
ORDER BY stage_no
