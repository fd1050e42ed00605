-- The ten most similar categories of each category; ties by category name.
SELECT category_x, neighbour_rank, category_y, power, counts_common
FROM (
  SELECT s.*, row_number() OVER (PARTITION BY category_x ORDER BY power DESC, category_y) AS neighbour_rank
  FROM ({tag_similarity}) s
)
WHERE neighbour_rank <= 10
