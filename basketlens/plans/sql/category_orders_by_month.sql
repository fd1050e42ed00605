-- Orders per category in each of the three months, ranked by April.
WITH a AS (SELECT DISTINCT *, strftime(action_time, '%Y-%m') AS m FROM action_log),
c AS (
  SELECT category,
    count(*) FILTER (WHERE m = '2018-02') AS orders_2018_02,
    count(*) FILTER (WHERE m = '2018-03') AS orders_2018_03,
    count(*) FILTER (WHERE m = '2018-04') AS orders_2018_04
  FROM a WHERE type = 'Order' AND m IN ('2018-02', '2018-03', '2018-04') GROUP BY category)
SELECT *, CAST(row_number() OVER (ORDER BY orders_2018_04 DESC, category) AS INTEGER) AS rank FROM c
