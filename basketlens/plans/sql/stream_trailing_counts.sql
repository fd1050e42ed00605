-- Orders and cart adds per customer in the last 7 and 15 days of the log; null for 0.
WITH a AS (SELECT DISTINCT *, CAST(action_time AS DATE) AS dt FROM action_log),
d AS (SELECT max(dt) AS last_day FROM a)
SELECT customer_id,
  nullif(count(*) FILTER (WHERE type = 'Order' AND dt > last_day - 7), 0) AS count_7_order,
  nullif(count(*) FILTER (WHERE type = 'SavedCart' AND dt > last_day - 7), 0) AS count_7_savedcart,
  nullif(count(*) FILTER (WHERE type = 'Order' AND dt > last_day - 15), 0) AS count_15_order,
  nullif(count(*) FILTER (WHERE type = 'SavedCart' AND dt > last_day - 15), 0) AS count_15_savedcart
FROM a, d GROUP BY customer_id
