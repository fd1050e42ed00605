-- Most frequent category per customer and behaviour; ties joined in code-point order.
WITH a AS (SELECT DISTINCT * FROM action_log),
n AS (SELECT customer_id, type, category, count(*) AS n FROM a
      WHERE type IN ('PageView', 'SavedCart', 'Order') GROUP BY ALL),
w AS (
  SELECT customer_id, type, string_agg(category, ',' ORDER BY category) AS label
  FROM n WHERE n = (SELECT max(n2.n) FROM n n2 WHERE n2.customer_id = n.customer_id AND n2.type = n.type)
  GROUP BY ALL)
SELECT c.customer_id,
       max(label) FILTER (WHERE type = 'PageView') AS pageview_category_max,
       max(label) FILTER (WHERE type = 'SavedCart') AS savedcart_category_max,
       max(label) FILTER (WHERE type = 'Order') AS order_category_max
FROM (SELECT DISTINCT customer_id FROM a) c LEFT JOIN w USING (customer_id)
GROUP BY c.customer_id
