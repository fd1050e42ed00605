-- View-to-order conversion per month in actions and in customers.
WITH a AS (SELECT DISTINCT *, strftime(action_time, '%Y-%m') AS action_month FROM action_log),
m AS (
  SELECT action_month,
    count(*) FILTER (WHERE type = 'PageView') AS views, count(*) FILTER (WHERE type = 'Order') AS orders,
    count(DISTINCT customer_id) FILTER (WHERE type = 'PageView') AS viewers,
    count(DISTINCT customer_id) FILTER (WHERE type = 'Order') AS buyers
  FROM a GROUP BY ALL)
SELECT *, CASE WHEN views > 0 THEN orders::DOUBLE / views END AS order_rate,
          CASE WHEN viewers > 0 THEN buyers::DOUBLE / viewers END AS buyer_rate
FROM m
