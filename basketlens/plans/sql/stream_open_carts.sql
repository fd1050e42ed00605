-- Cart adds later than every order of the product by that customer.
WITH a AS (SELECT DISTINCT * FROM action_log)
SELECT customer_id, product_id, max(action_time) AS carted_at, count(*) AS savedcarts
FROM a c WHERE type = 'SavedCart' AND NOT EXISTS (
  SELECT 1 FROM a o WHERE o.customer_id = c.customer_id AND o.product_id = c.product_id AND o.type = 'Order' AND o.action_time >= c.action_time)
GROUP BY customer_id, product_id
