-- Distinct customers per date and behaviour text.
SELECT CAST(action_time AS DATE) AS action_date, type, count(DISTINCT customer_id) AS users
FROM action_log GROUP BY ALL
