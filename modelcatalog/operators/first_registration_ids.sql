-- Stable ids: paths numbered by the run that first discovered them, then in scan order.
WITH d AS (
    SELECT DISTINCT l.run_id, l.file_path
    FROM file_listings l
    JOIN scan_runs r USING (run_id)
    WHERE starts_with(l.file_path, r.root_path || '/')
      AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
), f AS (
    SELECT file_path, min(run_id) AS first_run_id FROM d GROUP BY file_path
)
SELECT file_path AS FilePath,
       CAST(row_number() OVER (ORDER BY first_run_id, string_split(file_path, '/')) AS INTEGER) AS FileId,
       first_run_id
FROM f
