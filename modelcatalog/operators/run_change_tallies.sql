-- Per run: discovered files new, changed or unchanged against earlier runs,
-- and registered files under its root it did not discover.
WITH d AS (
    SELECT DISTINCT l.run_id, l.file_path,
           CASE WHEN l.content IS NULL THEN NULL ELSE sha256(l.content) END AS h
    FROM file_listings l
    JOIN scan_runs r USING (run_id)
    WHERE starts_with(l.file_path, r.root_path || '/')
      AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
), a AS (
    SELECT *, lag(run_id) OVER w AS prev_run, lag(h) OVER w AS prev_h
    FROM d WINDOW w AS (PARTITION BY file_path ORDER BY run_id)
), per AS (
    SELECT run_id,
           count(*) FILTER (WHERE prev_run IS NULL) AS new_files,
           count(*) FILTER (WHERE prev_run IS NOT NULL AND prev_h IS DISTINCT FROM h) AS changed_files,
           count(*) FILTER (WHERE prev_run IS NOT NULL AND prev_h IS NOT DISTINCT FROM h) AS unchanged_files
    FROM a GROUP BY run_id
), f AS (
    SELECT file_path, min(run_id) AS first_run FROM d GROUP BY file_path
), van AS (
    SELECT r.run_id, count(*) AS n
    FROM f JOIN scan_runs r ON f.first_run < r.run_id AND starts_with(f.file_path, r.root_path || '/')
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.run_id = r.run_id AND d.file_path = f.file_path)
    GROUP BY r.run_id
)
SELECT s.run_id,
       coalesce(per.new_files, 0)::BIGINT AS new_files,
       coalesce(per.changed_files, 0)::BIGINT AS changed_files,
       coalesce(per.unchanged_files, 0)::BIGINT AS unchanged_files,
       coalesce(van.n, 0)::BIGINT AS vanished_files
FROM scan_runs s LEFT JOIN per USING (run_id) LEFT JOIN van USING (run_id)
