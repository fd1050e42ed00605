-- Each customer's ten best (source, target) category pairs by weight times similarity.
WITH w AS ({user_tag_weights}), s AS ({tag_similarity})
SELECT w.customer_id, w.act_weight, s.counts_common, s.category_x, s.counts_category_x,
       s.category_y, s.counts_category_y, s.power, w.act_weight * s.power AS recommend
FROM w LEFT JOIN s ON s.category_x = w.category
QUALIFY row_number() OVER (PARTITION BY w.customer_id
          ORDER BY w.act_weight * s.power DESC NULLS LAST, w.category, s.category_y) <= 10
