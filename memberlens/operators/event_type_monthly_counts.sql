-- Distinct tickets and event rows per park, event month and event type.
SELECT park.active_location_key AS location_key, last_day(e.event_date) AS month_end, t.event_type,
       CAST(COUNT(DISTINCT e.ticket_key) AS BIGINT) AS tickets, CAST(COUNT(*) AS BIGINT) AS events
FROM membership_events e
JOIN locations park ON e.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong')
JOIN event_types t ON t.event_type_key = e.event_type_key
GROUP BY 1, 2, 3
