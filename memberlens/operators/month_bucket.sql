-- Each revenue line with the last day of its transaction month.
SELECT revenue_line_key, record_date, last_day(record_date) AS month_end FROM revenue
