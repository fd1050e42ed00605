-- Ordered pairs of different categories with the number of customers acting on both.
WITH p AS (SELECT DISTINCT customer_id, category FROM action_log WHERE gender IS DISTINCT FROM 'U')
SELECT x.category AS category_x, y.category AS category_y, count(*) AS counts_common
FROM p x JOIN p y ON x.customer_id = y.customer_id AND x.category <> y.category
GROUP BY ALL
