-- Sum of the as-coded per-action weights per customer and category.
SELECT customer_id, category, any_value(tfidf_ratio) AS tfidf_ratio, sum(act_weight) AS act_weight
FROM ({event_weights_as_coded}) GROUP BY customer_id, category
