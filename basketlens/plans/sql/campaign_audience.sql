-- Segment, time of day and best category of each customer of the merged log.
WITH merged AS MATERIALIZED (SELECT * FROM ({upsert_action_updates})),
result AS (
  WITH action_log AS (SELECT * FROM merged),
  r AS (SELECT w.customer_id, s.category_y, w.act_weight * s.power AS recommend
        FROM ({user_tag_weights}) w LEFT JOIN ({tag_similarity}) s ON s.category_x = w.category
        QUALIFY row_number() OVER (PARTITION BY w.customer_id
                  ORDER BY w.act_weight * s.power DESC NULLS LAST, w.category, s.category_y) = 1)
  SELECT g.customer_id, g.segment, p.pageview_hour_bin_max AS contact_day_part, r.category_y AS category, r.recommend
  FROM ({customer_segments}) g JOIN ({peak_day_part}) p USING (customer_id) LEFT JOIN r USING (customer_id))
SELECT * FROM result
