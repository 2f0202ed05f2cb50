-- Membership revenue per park, transaction month and payment label, with the label's class.
SELECT park.active_location_key AS location_key, last_day(r.record_date) AS month_end, r.payment_label_key,
       tpl.transaction_location,
       CASE WHEN tpl.transaction_location IS NULL THEN NULL ELSE tpl.transaction_location ILIKE '%recurring%' END AS is_recurring,
       CAST(SUM(r.membership_revenue) AS DECIMAL(28, 2)) AS amount, CAST(COUNT(*) AS BIGINT) AS rows
FROM revenue r JOIN locations park ON r.location_key = park.location_key AND park.country IN ('US', 'CA', 'Hong Kong')
LEFT JOIN payment_labels tpl ON tpl.payment_label_key = r.payment_label_key
GROUP BY 1, 2, 3, 4
