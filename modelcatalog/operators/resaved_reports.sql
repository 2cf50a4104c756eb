-- Snapshots whose file changed since the path's snapshot before, but whose set of columns did not.
WITH snapshots AS (
    SELECT DISTINCT file_path, run_id, file_hash,
           list_sort(list_distinct([coalesce('t' || c.table_name, '') || chr(31) || coalesce('c' || c.column_name, '')
                                    FOR c IN columns IF c IS NOT NULL])) AS structure
    FROM model_snapshots WHERE file_hash IS NOT NULL AND columns IS NOT NULL),
pairs AS (
    SELECT file_path, run_id, file_hash, structure,
           lag(run_id) OVER w AS previous_run_id, lag(file_hash) OVER w AS previous_hash, lag(structure) OVER w AS before
    FROM snapshots WINDOW w AS (PARTITION BY file_path ORDER BY run_id))
SELECT file_path, run_id, previous_run_id, previous_hash, file_hash
FROM pairs WHERE file_hash <> previous_hash AND structure = before
