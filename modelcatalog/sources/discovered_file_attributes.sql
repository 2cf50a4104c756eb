-- Base name, path as spelled and size of each discovered file of each run.
SELECT DISTINCT l.run_id, l.file_path AS FilePath,
       string_split(l.file_path, '/')[-1] AS FileName,
       l.file_size AS FileSizeBytes
FROM file_listings l
JOIN scan_runs r USING (run_id)
WHERE starts_with(l.file_path, r.root_path || '/')
  AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
