-- Lift of each category within each gender (gender 'U' and null excluded).
WITH a AS (SELECT DISTINCT * FROM action_log WHERE gender IS DISTINCT FROM 'U' AND gender IS NOT NULL),
mp AS (SELECT gender, category, count(*) AS m_p FROM a GROUP BY ALL),
ms AS (SELECT gender, count(*) AS m_s FROM a GROUP BY ALL),
wp AS (SELECT category, count(*) AS w_p FROM a GROUP BY ALL),
ws AS (SELECT count(*) AS w_s FROM a)
SELECT gender, category, m_p AS weight_m_p, m_s AS weight_m_s, w_s AS weight_w_s, w_p AS weight_w_p,
       (m_p::DOUBLE / m_s) * (w_s::DOUBLE / w_p) AS tfidf_ratio
FROM mp JOIN ms USING (gender) JOIN wp USING (category), ws
