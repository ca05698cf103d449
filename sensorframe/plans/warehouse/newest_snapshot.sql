-- The feature rows of the last snapshot.
SELECT * EXCLUDE (run_date) FROM curated_snapshots QUALIFY run_date = max(run_date) OVER ()
