-- The log as delivered, repeats kept.
SELECT * FROM action_log
