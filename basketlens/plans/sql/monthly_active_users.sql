-- Distinct customers per month.
SELECT strftime(action_time, '%Y-%m') AS action_month, count(DISTINCT customer_id) AS users
FROM action_log GROUP BY ALL
