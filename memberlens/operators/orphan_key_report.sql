-- Reference values in fact tables with no row in the table they point to.
SELECT 'memberships' AS fact_table, 'location_key' AS fact_column, CAST(f.location_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM memberships f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)
GROUP BY 3
UNION ALL
SELECT 'revenue' AS fact_table, 'location_key' AS fact_column, CAST(f.location_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM revenue f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)
GROUP BY 3
UNION ALL
SELECT 'bookings' AS fact_table, 'location_key' AS fact_column, CAST(f.location_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM bookings f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)
GROUP BY 3
UNION ALL
SELECT 'membership_events' AS fact_table, 'location_key' AS fact_column, CAST(f.location_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM membership_events f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)
GROUP BY 3
UNION ALL
SELECT 'survey_responses' AS fact_table, 'location_key' AS fact_column, CAST(f.location_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM survey_responses f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)
GROUP BY 3
UNION ALL
SELECT 'memberships' AS fact_table, 'product_key' AS fact_column, CAST(f.product_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM memberships f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products r WHERE r.product_key = f.product_key)
GROUP BY 3
UNION ALL
SELECT 'revenue' AS fact_table, 'product_key' AS fact_column, CAST(f.product_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM revenue f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products r WHERE r.product_key = f.product_key)
GROUP BY 3
UNION ALL
SELECT 'memberships' AS fact_table, 'booking_key' AS fact_column, CAST(f.booking_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM memberships f WHERE f.booking_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings r WHERE r.booking_key = f.booking_key)
GROUP BY 3
UNION ALL
SELECT 'revenue' AS fact_table, 'booking_key' AS fact_column, CAST(f.booking_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM revenue f WHERE f.booking_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings r WHERE r.booking_key = f.booking_key)
GROUP BY 3
UNION ALL
SELECT 'memberships' AS fact_table, 'customer_key' AS fact_column, CAST(f.customer_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM memberships f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers r WHERE r.customer_key = f.customer_key)
GROUP BY 3
UNION ALL
SELECT 'revenue' AS fact_table, 'payment_label_key' AS fact_column, CAST(f.payment_label_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM revenue f WHERE f.payment_label_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_labels r WHERE r.payment_label_key = f.payment_label_key)
GROUP BY 3
UNION ALL
SELECT 'membership_events' AS fact_table, 'ticket_key' AS fact_column, CAST(f.ticket_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM membership_events f WHERE f.ticket_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM memberships r WHERE r.ticket_key = f.ticket_key)
GROUP BY 3
UNION ALL
SELECT 'membership_events' AS fact_table, 'event_type_key' AS fact_column, CAST(f.event_type_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM membership_events f WHERE f.event_type_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_types r WHERE r.event_type_key = f.event_type_key)
GROUP BY 3
UNION ALL
SELECT 'survey_responses' AS fact_table, 'survey_key' AS fact_column, CAST(f.survey_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM survey_responses f WHERE f.survey_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM surveys r WHERE r.survey_key = f.survey_key)
GROUP BY 3
UNION ALL
SELECT 'survey_responses' AS fact_table, 'answer_key' AS fact_column, CAST(f.answer_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM survey_responses f WHERE f.answer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_answers r WHERE r.answer_key = f.answer_key)
GROUP BY 3
