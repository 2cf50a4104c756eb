-- Per run: newly appearing paths paired with vanished registered paths of identical bytes.
WITH d AS (
    SELECT DISTINCT l.run_id, l.file_path,
           CASE WHEN l.content IS NULL THEN NULL ELSE sha256(l.content) END AS h
    FROM file_listings l
    JOIN scan_runs r USING (run_id)
    WHERE starts_with(l.file_path, r.root_path || '/')
      AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
), f AS (
    SELECT file_path, min(run_id) AS first_run FROM d GROUP BY file_path
), gone AS (
    SELECT r.run_id, f.file_path,
           (SELECT first(d.h ORDER BY d.run_id DESC) FROM d
             WHERE d.file_path = f.file_path AND d.run_id < r.run_id) AS h
    FROM f JOIN scan_runs r ON f.first_run < r.run_id AND starts_with(f.file_path, r.root_path || '/')
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.run_id = r.run_id AND d.file_path = f.file_path)
), fresh AS (
    SELECT d.run_id, d.file_path, d.h FROM d JOIN f USING (file_path) WHERE f.first_run = d.run_id
)
SELECT gone.run_id, gone.file_path AS old_path, fresh.file_path AS new_path, gone.h AS FileHash
FROM gone JOIN fresh ON gone.run_id = fresh.run_id AND gone.h = fresh.h
