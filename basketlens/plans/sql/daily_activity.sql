-- Per month and day of month: behaviour pairs, customers and buyers.
SELECT strftime(action_time, '%Y-%m') AS action_month, CAST(day(action_time) AS INTEGER) AS action_day,
       count(DISTINCT (customer_id, type)) AS user_behaviors, count(DISTINCT customer_id) AS users,
       count(DISTINCT customer_id) FILTER (WHERE type = 'Order') AS buyers
FROM action_log GROUP BY ALL
