-- Active tickets at every calendar month end from a park's first join month to the last month before the report date.
WITH scoped AS (SELECT f.* REPLACE (park.active_location_key AS location_key) FROM memberships f JOIN locations park ON f.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong')),
bounds AS (SELECT location_key, min(date_trunc('month', join_date)) AS first_month FROM scoped
           WHERE join_date IS NOT NULL GROUP BY 1),
months AS (SELECT b.location_key, CAST(last_day(CAST(g.m AS DATE)) AS DATE) AS month_end
           FROM bounds b, LATERAL generate_series(CAST(b.first_month AS TIMESTAMP),
                CAST(date_trunc('month', {as_of}) - INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m))
SELECT mo.location_key, mo.month_end, CAST(COUNT(DISTINCT m.ticket_key) AS BIGINT) AS members_active
FROM months mo
LEFT JOIN scoped m ON m.location_key = mo.location_key AND m.join_date <= mo.month_end
                  AND (m.termination_date IS NULL OR m.termination_date > mo.month_end)
GROUP BY 1, 2
