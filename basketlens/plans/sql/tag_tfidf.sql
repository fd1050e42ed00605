-- TF-IDF of each category for each customer from action counts (gender 'U' excluded).
WITH a AS (SELECT DISTINCT * FROM action_log WHERE gender IS DISTINCT FROM 'U'),
mp AS (SELECT customer_id, category, count(*) AS m_p FROM a GROUP BY ALL),
ms AS (SELECT customer_id, count(*) AS m_s FROM a GROUP BY ALL),
wp AS (SELECT category, count(*) AS w_p FROM a GROUP BY ALL),
ws AS (SELECT count(*) AS w_s FROM a)
SELECT customer_id, category, m_p AS weight_m_p, m_s AS weight_m_s, w_p AS weight_w_p, w_s AS weight_w_s,
       (m_p::DOUBLE / m_s) * log10(w_s::DOUBLE / w_p) AS tfidf_ratio
FROM mp JOIN ms USING (customer_id) JOIN wp USING (category), ws
