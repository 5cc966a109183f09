-- Sessions reaching each stage, each stage strictly after the previous one.
WITH ev AS (SELECT session_id, event_type, event_ts FROM site_events),
t1 AS (SELECT session_id, min(event_ts) AS t FROM ev WHERE event_type = 'visit' GROUP BY 1),
t2 AS (SELECT e.session_id, min(e.event_ts) AS t FROM ev e JOIN t1 ON e.session_id = t1.session_id
       WHERE e.event_type = 'browse' AND e.event_ts > t1.t GROUP BY 1),
t3 AS (SELECT e.session_id, min(e.event_ts) AS t FROM ev e JOIN t2 ON e.session_id = t2.session_id
       WHERE e.event_type = 'cart' AND e.event_ts > t2.t GROUP BY 1),
t4 AS (SELECT e.session_id, min(e.event_ts) AS t FROM ev e JOIN t3 ON e.session_id = t3.session_id
       WHERE e.event_type = 'checkout' AND e.event_ts > t3.t GROUP BY 1),
t5 AS (SELECT e.session_id, min(e.event_ts) AS t FROM ev e JOIN t4 ON e.session_id = t4.session_id
       WHERE e.event_type = 'pay' AND e.event_ts > t4.t GROUP BY 1)
SELECT CAST(1 AS INTEGER) AS stage_no, 'visit' AS stage, (SELECT count(*) FROM t1) AS users
UNION ALL SELECT 2, 'browse', (SELECT count(*) FROM t2)
UNION ALL SELECT 3, 'cart', (SELECT count(*) FROM t3)
UNION ALL SELECT 4, 'checkout', (SELECT count(*) FROM t4)
UNION ALL SELECT 5, 'pay', (SELECT count(*) FROM t5)
ORDER BY stage_no
