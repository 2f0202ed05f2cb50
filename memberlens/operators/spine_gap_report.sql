-- Park-months with active or joining tickets but no revenue row, so missing from the report.
WITH scoped AS (SELECT f.* REPLACE (park.active_location_key AS location_key) FROM memberships f JOIN locations park ON f.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong')), spine AS (SELECT DISTINCT park.active_location_key AS location_key, last_day(r.record_date) AS month_end FROM revenue r JOIN locations park ON r.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong') WHERE r.record_date IS NOT NULL),
bounds AS (SELECT location_key, min(date_trunc('month', join_date)) AS first_month FROM scoped
           WHERE join_date IS NOT NULL GROUP BY 1),
months AS (SELECT b.location_key, CAST(last_day(CAST(g.m AS DATE)) AS DATE) AS month_end
           FROM bounds b, LATERAL generate_series(CAST(b.first_month AS TIMESTAMP),
                CAST(date_trunc('month', {as_of}) - INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
cand AS (SELECT * FROM months mo WHERE NOT EXISTS (SELECT 1 FROM spine s WHERE s.location_key = mo.location_key AND s.month_end = mo.month_end)),
a AS (SELECT c.location_key, c.month_end, COUNT(DISTINCT m.ticket_key) AS active_tickets
      FROM cand c LEFT JOIN scoped m ON m.location_key = c.location_key AND m.join_date <= c.month_end
       AND (m.termination_date IS NULL OR m.termination_date > c.month_end) GROUP BY 1, 2),
nw AS (SELECT location_key, last_day(join_date) AS month_end, COUNT(DISTINCT ticket_key) AS new_tickets
       FROM scoped WHERE join_date IS NOT NULL GROUP BY 1, 2)
SELECT a.location_key, a.month_end, CAST(a.active_tickets AS BIGINT) AS active_tickets,
       CAST(coalesce(nw.new_tickets, 0) AS BIGINT) AS new_tickets
FROM a LEFT JOIN nw ON nw.location_key = a.location_key AND nw.month_end = a.month_end
WHERE a.active_tickets > 0 OR coalesce(nw.new_tickets, 0) > 0
