-- Cosine similarity of categories from the customers they share.
SELECT c.category_x, c.category_y, c.counts_common,
       rx.counts_category_user AS counts_category_x, ry.counts_category_user AS counts_category_y,
       c.counts_common / sqrt(rx.counts_category_user::DOUBLE * ry.counts_category_user) AS power
FROM ({tag_cooccurrence}) c
JOIN ({tag_reach}) rx ON rx.category = c.category_x
JOIN ({tag_reach}) ry ON ry.category = c.category_y
