-- One row per action with all columns as delivered.
SELECT DISTINCT * FROM action_log
