-- The same profile as from the whole log at once.
SELECT * FROM ({user_profile})
