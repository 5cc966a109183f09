-- Each event once: its delivery with the earliest received_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM site_events
) WHERE rn = 1
