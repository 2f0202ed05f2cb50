-- Terminations per park, termination month and stored cancel reason, with the reason class.
WITH scoped AS (SELECT f.* REPLACE (park.active_location_key AS location_key) FROM memberships f JOIN locations park ON f.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong'))
SELECT location_key, last_day(termination_date) AS month_end, cancel_reason,
       CASE WHEN cancel_reason IS NULL THEN 'unclassified' WHEN cancel_reason = 'Upgraded' THEN 'upgrade'
            WHEN cancel_reason IN ('Payment Issue', 'Lapsed') THEN 'involuntary' ELSE 'voluntary' END AS reason_class,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT ticket_key) AS BIGINT) AS tickets
FROM scoped WHERE termination_date IS NOT NULL GROUP BY 1, 2, 3, 4
