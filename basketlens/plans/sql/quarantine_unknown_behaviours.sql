-- Actions whose behaviour is not one of the five known names.
SELECT DISTINCT action_id, customer_id, action_time, type FROM action_log
WHERE type IS NULL OR type NOT IN ('PageView', 'SavedCart', 'Order', 'Follow', 'Comment')
