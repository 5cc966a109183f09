-- Rates per stage of the clickstream funnel.
WITH f AS ({funnel_from_events}),
r AS (
  SELECT stage_no, stage, users,
         round_even(100.0 * users / nullif(first_value(users) OVER (ORDER BY stage_no), 0) * 10, 0) / 10 AS overall_pct,
         CASE WHEN stage_no = 1 THEN round_even(100.0 * users / nullif(users, 0) * 10, 0) / 10
              ELSE round_even(100.0 * users / nullif(lag(users) OVER (ORDER BY stage_no), 0) * 10, 0) / 10 END AS step_pct
  FROM f
)
SELECT *, round_even((100.0 - step_pct) * 10, 0) / 10 AS drop_pct,
       coalesce(round_even((100.0 - step_pct) * 10, 0) / 10 > 50, false) AS flagged
FROM r ORDER BY stage_no
