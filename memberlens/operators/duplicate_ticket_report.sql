-- Tickets on two or more membership rows, with their distinct versions and load-time span.
WITH d AS (SELECT *, COUNT(*) AS copies FROM memberships WHERE ticket_key IS NOT NULL GROUP BY ALL)
SELECT ticket_key, CAST(SUM(copies) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       COUNT(*) > 1 AS conflicting, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM d GROUP BY ticket_key HAVING SUM(copies) >= 2
