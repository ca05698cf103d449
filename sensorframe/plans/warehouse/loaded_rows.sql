-- Every row that is ever in the target; those that were there at first have no run_date.
-- uses: snapshot_checks
SELECT * FROM feature_target
UNION ALL BY NAME
SELECT * FROM curated_snapshots WHERE run_date IN (SELECT run_date FROM snapshot_checks WHERE accepted)
