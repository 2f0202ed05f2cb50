-- Rule violations per input table: NULL and repeated keys, repeated rows, orphan references.
SELECT 'locations' AS table_name, 'null_key' AS check_name, 'location_key' AS column_name, CAST((SELECT COUNT(*) FROM locations WHERE location_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM locations) AS BIGINT) AS total_rows
UNION ALL
SELECT 'locations', 'repeated_key', 'location_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT location_key, COUNT(*) AS n FROM locations WHERE location_key IS NOT NULL GROUP BY location_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM locations) AS BIGINT)
UNION ALL
SELECT 'locations', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM locations) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM locations)) AS BIGINT), CAST((SELECT COUNT(*) FROM locations) AS BIGINT)
UNION ALL
SELECT 'memberships' AS table_name, 'null_key' AS check_name, 'ticket_key' AS column_name, CAST((SELECT COUNT(*) FROM memberships WHERE ticket_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM memberships) AS BIGINT) AS total_rows
UNION ALL
SELECT 'memberships', 'repeated_key', 'ticket_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT ticket_key, COUNT(*) AS n FROM memberships WHERE ticket_key IS NOT NULL GROUP BY ticket_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM memberships) AS BIGINT)
UNION ALL
SELECT 'memberships', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM memberships) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM memberships)) AS BIGINT), CAST((SELECT COUNT(*) FROM memberships) AS BIGINT)
UNION ALL
SELECT 'revenue' AS table_name, 'null_key' AS check_name, 'revenue_line_key' AS column_name, CAST((SELECT COUNT(*) FROM revenue WHERE revenue_line_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM revenue) AS BIGINT) AS total_rows
UNION ALL
SELECT 'revenue', 'repeated_key', 'revenue_line_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT revenue_line_key, COUNT(*) AS n FROM revenue WHERE revenue_line_key IS NOT NULL GROUP BY revenue_line_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM revenue) AS BIGINT)
UNION ALL
SELECT 'revenue', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM revenue) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM revenue)) AS BIGINT), CAST((SELECT COUNT(*) FROM revenue) AS BIGINT)
UNION ALL
SELECT 'bookings' AS table_name, 'null_key' AS check_name, 'booking_key' AS column_name, CAST((SELECT COUNT(*) FROM bookings WHERE booking_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM bookings) AS BIGINT) AS total_rows
UNION ALL
SELECT 'bookings', 'repeated_key', 'booking_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT booking_key, COUNT(*) AS n FROM bookings WHERE booking_key IS NOT NULL GROUP BY booking_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM bookings) AS BIGINT)
UNION ALL
SELECT 'bookings', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM bookings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bookings)) AS BIGINT), CAST((SELECT COUNT(*) FROM bookings) AS BIGINT)
UNION ALL
SELECT 'products' AS table_name, 'null_key' AS check_name, 'product_key' AS column_name, CAST((SELECT COUNT(*) FROM products WHERE product_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM products) AS BIGINT) AS total_rows
UNION ALL
SELECT 'products', 'repeated_key', 'product_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT product_key, COUNT(*) AS n FROM products WHERE product_key IS NOT NULL GROUP BY product_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM products) AS BIGINT)
UNION ALL
SELECT 'products', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT), CAST((SELECT COUNT(*) FROM products) AS BIGINT)
UNION ALL
SELECT 'customers' AS table_name, 'null_key' AS check_name, 'customer_key' AS column_name, CAST((SELECT COUNT(*) FROM customers WHERE customer_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM customers) AS BIGINT) AS total_rows
UNION ALL
SELECT 'customers', 'repeated_key', 'customer_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT customer_key, COUNT(*) AS n FROM customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM customers) AS BIGINT)
UNION ALL
SELECT 'customers', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT), CAST((SELECT COUNT(*) FROM customers) AS BIGINT)
UNION ALL
SELECT 'membership_events' AS table_name, 'null_key' AS check_name, 'event_key' AS column_name, CAST((SELECT COUNT(*) FROM membership_events WHERE event_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM membership_events) AS BIGINT) AS total_rows
UNION ALL
SELECT 'membership_events', 'repeated_key', 'event_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT event_key, COUNT(*) AS n FROM membership_events WHERE event_key IS NOT NULL GROUP BY event_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM membership_events) AS BIGINT)
UNION ALL
SELECT 'membership_events', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM membership_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM membership_events)) AS BIGINT), CAST((SELECT COUNT(*) FROM membership_events) AS BIGINT)
UNION ALL
SELECT 'event_types' AS table_name, 'null_key' AS check_name, 'event_type_key' AS column_name, CAST((SELECT COUNT(*) FROM event_types WHERE event_type_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM event_types) AS BIGINT) AS total_rows
UNION ALL
SELECT 'event_types', 'repeated_key', 'event_type_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT event_type_key, COUNT(*) AS n FROM event_types WHERE event_type_key IS NOT NULL GROUP BY event_type_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM event_types) AS BIGINT)
UNION ALL
SELECT 'event_types', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM event_types) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM event_types)) AS BIGINT), CAST((SELECT COUNT(*) FROM event_types) AS BIGINT)
UNION ALL
SELECT 'survey_responses' AS table_name, 'null_key' AS check_name, 'response_key' AS column_name, CAST((SELECT COUNT(*) FROM survey_responses WHERE response_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM survey_responses) AS BIGINT) AS total_rows
UNION ALL
SELECT 'survey_responses', 'repeated_key', 'response_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT response_key, COUNT(*) AS n FROM survey_responses WHERE response_key IS NOT NULL GROUP BY response_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_responses) AS BIGINT)
UNION ALL
SELECT 'survey_responses', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM survey_responses) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_responses) AS BIGINT)
UNION ALL
SELECT 'surveys' AS table_name, 'null_key' AS check_name, 'survey_key' AS column_name, CAST((SELECT COUNT(*) FROM surveys WHERE survey_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM surveys) AS BIGINT) AS total_rows
UNION ALL
SELECT 'surveys', 'repeated_key', 'survey_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT survey_key, COUNT(*) AS n FROM surveys WHERE survey_key IS NOT NULL GROUP BY survey_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM surveys) AS BIGINT)
UNION ALL
SELECT 'surveys', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM surveys) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM surveys)) AS BIGINT), CAST((SELECT COUNT(*) FROM surveys) AS BIGINT)
UNION ALL
SELECT 'survey_answers' AS table_name, 'null_key' AS check_name, 'answer_key' AS column_name, CAST((SELECT COUNT(*) FROM survey_answers WHERE answer_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM survey_answers) AS BIGINT) AS total_rows
UNION ALL
SELECT 'survey_answers', 'repeated_key', 'answer_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT answer_key, COUNT(*) AS n FROM survey_answers WHERE answer_key IS NOT NULL GROUP BY answer_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_answers) AS BIGINT)
UNION ALL
SELECT 'survey_answers', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM survey_answers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM survey_answers)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_answers) AS BIGINT)
UNION ALL
SELECT 'payment_labels' AS table_name, 'null_key' AS check_name, 'payment_label_key' AS column_name, CAST((SELECT COUNT(*) FROM payment_labels WHERE payment_label_key IS NULL) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM payment_labels) AS BIGINT) AS total_rows
UNION ALL
SELECT 'payment_labels', 'repeated_key', 'payment_label_key', CAST((SELECT coalesce(SUM(n), 0) FROM (SELECT payment_label_key, COUNT(*) AS n FROM payment_labels WHERE payment_label_key IS NOT NULL GROUP BY payment_label_key HAVING COUNT(*) > 1)) AS BIGINT), CAST((SELECT COUNT(*) FROM payment_labels) AS BIGINT)
UNION ALL
SELECT 'payment_labels', 'repeated_row', '*', CAST((SELECT COUNT(*) FROM payment_labels) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment_labels)) AS BIGINT), CAST((SELECT COUNT(*) FROM payment_labels) AS BIGINT)
UNION ALL
SELECT 'memberships', 'orphan', 'location_key', CAST((SELECT COUNT(*) FROM memberships f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM memberships) AS BIGINT)
UNION ALL
SELECT 'revenue', 'orphan', 'location_key', CAST((SELECT COUNT(*) FROM revenue f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM revenue) AS BIGINT)
UNION ALL
SELECT 'bookings', 'orphan', 'location_key', CAST((SELECT COUNT(*) FROM bookings f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM bookings) AS BIGINT)
UNION ALL
SELECT 'membership_events', 'orphan', 'location_key', CAST((SELECT COUNT(*) FROM membership_events f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM membership_events) AS BIGINT)
UNION ALL
SELECT 'survey_responses', 'orphan', 'location_key', CAST((SELECT COUNT(*) FROM survey_responses f WHERE f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.location_key = f.location_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_responses) AS BIGINT)
UNION ALL
SELECT 'memberships', 'orphan', 'product_key', CAST((SELECT COUNT(*) FROM memberships f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products r WHERE r.product_key = f.product_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM memberships) AS BIGINT)
UNION ALL
SELECT 'revenue', 'orphan', 'product_key', CAST((SELECT COUNT(*) FROM revenue f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products r WHERE r.product_key = f.product_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM revenue) AS BIGINT)
UNION ALL
SELECT 'memberships', 'orphan', 'booking_key', CAST((SELECT COUNT(*) FROM memberships f WHERE f.booking_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings r WHERE r.booking_key = f.booking_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM memberships) AS BIGINT)
UNION ALL
SELECT 'revenue', 'orphan', 'booking_key', CAST((SELECT COUNT(*) FROM revenue f WHERE f.booking_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings r WHERE r.booking_key = f.booking_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM revenue) AS BIGINT)
UNION ALL
SELECT 'memberships', 'orphan', 'customer_key', CAST((SELECT COUNT(*) FROM memberships f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers r WHERE r.customer_key = f.customer_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM memberships) AS BIGINT)
UNION ALL
SELECT 'revenue', 'orphan', 'payment_label_key', CAST((SELECT COUNT(*) FROM revenue f WHERE f.payment_label_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_labels r WHERE r.payment_label_key = f.payment_label_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM revenue) AS BIGINT)
UNION ALL
SELECT 'membership_events', 'orphan', 'ticket_key', CAST((SELECT COUNT(*) FROM membership_events f WHERE f.ticket_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM memberships r WHERE r.ticket_key = f.ticket_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM membership_events) AS BIGINT)
UNION ALL
SELECT 'membership_events', 'orphan', 'event_type_key', CAST((SELECT COUNT(*) FROM membership_events f WHERE f.event_type_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_types r WHERE r.event_type_key = f.event_type_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM membership_events) AS BIGINT)
UNION ALL
SELECT 'survey_responses', 'orphan', 'survey_key', CAST((SELECT COUNT(*) FROM survey_responses f WHERE f.survey_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM surveys r WHERE r.survey_key = f.survey_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_responses) AS BIGINT)
UNION ALL
SELECT 'survey_responses', 'orphan', 'answer_key', CAST((SELECT COUNT(*) FROM survey_responses f WHERE f.answer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_answers r WHERE r.answer_key = f.answer_key)) AS BIGINT), CAST((SELECT COUNT(*) FROM survey_responses) AS BIGINT)
