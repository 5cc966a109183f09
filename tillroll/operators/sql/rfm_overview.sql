-- Customers scored and the lowest and highest total score.
WITH rfm AS ({rfm_table})
SELECT count(*) AS customers, min(rfm_score) AS min_rfm_score, max(rfm_score) AS max_rfm_score FROM rfm
