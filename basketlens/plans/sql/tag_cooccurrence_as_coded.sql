-- As coded: action pairs of one customer in two different categories.
WITH a AS (SELECT DISTINCT * FROM action_log WHERE gender IS DISTINCT FROM 'U')
SELECT x.category AS category_x, y.category AS category_y, count(*) AS counts_common
FROM a x JOIN a y ON x.customer_id = y.customer_id AND x.category <> y.category
GROUP BY ALL
