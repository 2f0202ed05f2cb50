-- Fact rows per table and event month, and those loaded after the month closed (grace of 0 days).
WITH r AS (
    SELECT 'memberships' AS table_name, coalesce(termination_date, join_date) AS d, loaded_at FROM memberships
    UNION ALL SELECT 'revenue', record_date, loaded_at FROM revenue
    UNION ALL SELECT 'membership_events', event_date, loaded_at FROM membership_events
),
x AS (SELECT table_name, last_day(d) AS month_end, loaded_at, CAST(last_day(d) + 1 AS TIMESTAMP) AS cutoff
      FROM r WHERE d IS NOT NULL)
SELECT table_name, month_end, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE loaded_at >= cutoff) AS BIGINT) AS late_rows,
       CAST(MAX(CASE WHEN loaded_at >= cutoff THEN date_diff('day', cutoff, loaded_at) END) AS BIGINT) AS max_lag_days
FROM x GROUP BY 1, 2
