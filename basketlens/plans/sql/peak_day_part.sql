-- Most frequent day part per customer and behaviour; ties joined in time-of-day order.
WITH a AS (SELECT DISTINCT * FROM action_log),
p AS (
  SELECT customer_id, type,
         CASE WHEN hour(action_time) <= 5 THEN 1 WHEN hour(action_time) <= 10 THEN 2
              WHEN hour(action_time) <= 13 THEN 3 WHEN hour(action_time) <= 18 THEN 4 ELSE 5 END AS part
  FROM a WHERE type IN ('PageView', 'SavedCart', 'Order')),
n AS (SELECT customer_id, type, part, count(*) AS n FROM p GROUP BY ALL),
w AS (
  SELECT customer_id, type,
         string_agg(['凌晨', '上午', '中午', '下午', '晚上'][part], ',' ORDER BY part) AS label
  FROM n WHERE n = (SELECT max(n2.n) FROM n n2 WHERE n2.customer_id = n.customer_id AND n2.type = n.type)
  GROUP BY ALL)
SELECT c.customer_id,
       max(label) FILTER (WHERE type = 'PageView') AS pageview_hour_bin_max,
       max(label) FILTER (WHERE type = 'SavedCart') AS savedcart_hour_bin_max,
       max(label) FILTER (WHERE type = 'Order') AS order_hour_bin_max
FROM (SELECT DISTINCT customer_id FROM a) c LEFT JOIN w USING (customer_id)
GROUP BY c.customer_id
