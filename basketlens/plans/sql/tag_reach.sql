-- Distinct customers per category (gender 'U' excluded).
SELECT category, count(DISTINCT customer_id) AS counts_category_user
FROM action_log WHERE gender IS DISTINCT FROM 'U' GROUP BY category
