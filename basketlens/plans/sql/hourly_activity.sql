-- Per hour of day: distinct (customer, behaviour) pairs and distinct customers.
SELECT CAST(hour(action_time) AS INTEGER) AS action_hour,
       count(DISTINCT (customer_id, type)) AS user_behaviors, count(DISTINCT customer_id) AS users
FROM action_log GROUP BY ALL
