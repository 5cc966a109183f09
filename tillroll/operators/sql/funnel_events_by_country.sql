-- Clickstream funnel per country value; null is a group of its own.
WITH ev AS (SELECT country AS g, session_id, event_type, event_ts FROM site_events),
t1 AS (SELECT g, session_id, min(event_ts) AS t FROM ev WHERE event_type = 'visit' GROUP BY 1, 2),
t2 AS (SELECT e.g, e.session_id, min(e.event_ts) AS t FROM ev e JOIN t1
         ON e.session_id = t1.session_id AND e.g IS NOT DISTINCT FROM t1.g
       WHERE e.event_type = 'browse' AND e.event_ts > t1.t GROUP BY 1, 2),
t3 AS (SELECT e.g, e.session_id, min(e.event_ts) AS t FROM ev e JOIN t2
         ON e.session_id = t2.session_id AND e.g IS NOT DISTINCT FROM t2.g
       WHERE e.event_type = 'cart' AND e.event_ts > t2.t GROUP BY 1, 2),
t4 AS (SELECT e.g, e.session_id, min(e.event_ts) AS t FROM ev e JOIN t3
         ON e.session_id = t3.session_id AND e.g IS NOT DISTINCT FROM t3.g
       WHERE e.event_type = 'checkout' AND e.event_ts > t3.t GROUP BY 1, 2),
t5 AS (SELECT e.g, e.session_id, min(e.event_ts) AS t FROM ev e JOIN t4
         ON e.session_id = t4.session_id AND e.g IS NOT DISTINCT FROM t4.g
       WHERE e.event_type = 'pay' AND e.event_ts > t4.t GROUP BY 1, 2),
counts AS (
  SELECT g, 1 AS stage_no, count(*) AS users FROM t1 GROUP BY g
  UNION ALL SELECT g, 2, count(*) FROM t2 GROUP BY g
  UNION ALL SELECT g, 3, count(*) FROM t3 GROUP BY g
  UNION ALL SELECT g, 4, count(*) FROM t4 GROUP BY g
  UNION ALL SELECT g, 5, count(*) FROM t5 GROUP BY g
),
grid AS (
  SELECT DISTINCT t1.g, s.stage_no, s.stage FROM t1,
    (VALUES (1, 'visit'), (2, 'browse'), (3, 'cart'), (4, 'checkout'), (5, 'pay')) s(stage_no, stage)
)
SELECT grid.g AS country, CAST(grid.stage_no AS INTEGER) AS stage_no, grid.stage,
       CAST(coalesce(counts.users, 0) AS BIGINT) AS users
FROM grid LEFT JOIN counts ON grid.g IS NOT DISTINCT FROM counts.g AND grid.stage_no = counts.stage_no
