"""Table-level jobs: read stored tables under a data folder, run operators,
publish results where the job calls for it, and return a DataFrame."""
