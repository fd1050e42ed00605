-- Each gender's ten categories with the highest lift; ties by category.
SELECT gender, category, weight_m_p, weight_m_s, weight_w_s, weight_w_p, tfidf_ratio
FROM ({group_tag_lift})
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY tfidf_ratio DESC, category) <= 10
