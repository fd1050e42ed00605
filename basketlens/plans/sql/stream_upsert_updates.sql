-- The merged log's key columns.
SELECT action_id, customer_id, action_time, type, category, shop_score, received_at FROM ({upsert_action_updates})
