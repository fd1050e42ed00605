-- Customers active in February, in March and in both, per behaviour.
WITH kinds AS (SELECT unnest(['All', 'PageView', 'SavedCart', 'Order', 'Follow', 'Comment']) AS type),
u AS (SELECT DISTINCT k.type, customer_id, strftime(action_time, '%Y-%m') AS m
      FROM action_log a JOIN kinds k ON k.type = 'All' OR k.type = a.type),
b AS (SELECT type, customer_id FROM u WHERE m = '2018-02'),
f AS (SELECT type, customer_id FROM u WHERE m = '2018-03'),
n AS (SELECT type,
        (SELECT count(*) FROM b WHERE b.type = k.type) AS users_before,
        (SELECT count(*) FROM f WHERE f.type = k.type) AS users_after,
        (SELECT count(*) FROM b JOIN f USING (type, customer_id) WHERE b.type = k.type) AS kept
      FROM kinds k)
SELECT type, users_before, users_after, kept, users_before - kept AS lost, users_after - kept AS gained,
  CASE WHEN users_before > 0 THEN (users_after - users_before)::DOUBLE / users_before END AS change_ratio
FROM n
