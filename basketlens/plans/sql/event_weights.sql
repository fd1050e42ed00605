-- Per action: behaviour weight, decay, repeat count and TF-IDF, and their product.
WITH a AS (SELECT DISTINCT * FROM action_log WHERE gender IS DISTINCT FROM 'U'),
bc AS (SELECT customer_id, type, category, count(*) AS behavior_count FROM a GROUP BY ALL),
tf AS ({tag_tfidf}),
e AS (
  SELECT a.action_id, a.customer_id, a.type, a.category,
    CASE a.type WHEN 'PageView' THEN 0.3 WHEN 'Follow' THEN 0.5 WHEN 'SavedCart' THEN 1.0
                WHEN 'Order' THEN 1.5 WHEN 'Comment' THEN 2.0 ELSE 0.3 END::DOUBLE AS act_weight_init,
    CASE WHEN a.type = 'SavedCart' THEN 1.0::DOUBLE
         ELSE exp(-0.1556 * datediff('day', CAST(a.action_time AS DATE), DATE '2018-05-01')) END AS time_reduce_ratio,
    bc.behavior_count, tf.tfidf_ratio
  FROM a JOIN bc USING (customer_id, type, category) JOIN tf USING (customer_id, category))
SELECT *, act_weight_init * time_reduce_ratio * behavior_count * tfidf_ratio AS act_weight FROM e
