-- Files each scan run selects: below its root folder, last path component
-- matching its name pattern case-sensitively.
SELECT DISTINCT l.run_id, l.file_path
FROM file_listings l
JOIN scan_runs r USING (run_id)
WHERE starts_with(l.file_path, r.root_path || '/')
  AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
