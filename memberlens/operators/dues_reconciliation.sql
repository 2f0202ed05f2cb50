-- Membership revenue per park and month split into recurring, new and unlabelled parts.
WITH lines AS (SELECT park.active_location_key AS location_key, last_day(r.record_date) AS month_end,
                r.membership_revenue, tpl.transaction_location
         FROM revenue r JOIN locations park ON r.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong')
         LEFT JOIN payment_labels tpl ON tpl.payment_label_key = r.payment_label_key)
SELECT location_key, month_end,
       CAST(coalesce(SUM(membership_revenue), 0) AS DECIMAL(28, 2)) AS total_revenue,
       CAST(coalesce(SUM(CASE WHEN transaction_location ILIKE '%recurring%' THEN membership_revenue END), 0) AS DECIMAL(28, 2)) AS recurring,
       CAST(coalesce(SUM(CASE WHEN transaction_location NOT ILIKE '%recurring%' THEN membership_revenue END), 0) AS DECIMAL(28, 2)) AS new,
       CAST(coalesce(SUM(CASE WHEN transaction_location IS NULL THEN membership_revenue END), 0) AS DECIMAL(28, 2)) AS unlabelled,
       CAST(COUNT(CASE WHEN transaction_location IS NULL THEN 1 END) AS BIGINT) AS unlabelled_rows
FROM lines GROUP BY 1, 2
