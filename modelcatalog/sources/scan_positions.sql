-- Position of each discovered file in its run, paths compared folder by folder.
WITH d AS (
    SELECT DISTINCT l.run_id, l.file_path
    FROM file_listings l
    JOIN scan_runs r USING (run_id)
    WHERE starts_with(l.file_path, r.root_path || '/')
      AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
)
SELECT run_id, file_path,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY string_split(file_path, '/')) AS INTEGER)
           AS scan_position
FROM d
