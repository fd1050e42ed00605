-- Frequent groups of ordered categories, grown by one category at a time.
WITH RECURSIVE a AS (SELECT DISTINCT customer_id, category FROM action_log WHERE type = 'Order'),
t AS (SELECT count(DISTINCT customer_id) AS total FROM a),
one AS (SELECT category, list(customer_id) AS who FROM a GROUP BY category
        HAVING count(*) >= 5 AND count(*) >= 0.01 * (SELECT total FROM t)),
groups(items, who) AS (
  SELECT [category], who FROM one
  UNION ALL
  SELECT list_append(g.items, one.category), list_intersect(g.who, one.who) FROM groups g JOIN one ON one.category > g.items[-1]
  WHERE len(list_intersect(g.who, one.who)) >= 5 AND len(list_intersect(g.who, one.who)) >= 0.01 * (SELECT total FROM t)),
r AS (SELECT items, who, unnest(items) AS offer FROM groups WHERE len(items) > 1)
SELECT b.items AS bought, r.offer, len(r.who)::BIGINT AS customers, len(r.who) / len(b.who) AS confidence,
  len(r.who) / len(b.who) / (len(one.who) / (SELECT total FROM t)) AS lift
FROM r JOIN groups b ON b.items = list_filter(r.items, lambda x: x <> r.offer) JOIN one ON one.category = r.offer
