-- Registered files sharing identical bytes, by the hash of their last discovery.
WITH d AS (
    SELECT DISTINCT l.run_id, l.file_path,
           CASE WHEN l.content IS NULL THEN NULL ELSE sha256(l.content) END AS h
    FROM file_listings l
    JOIN scan_runs r USING (run_id)
    WHERE starts_with(l.file_path, r.root_path || '/')
      AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
), reg AS (
    SELECT file_path, first(h ORDER BY run_id DESC) AS FileHash FROM d GROUP BY file_path
)
SELECT FileHash, count(*)::BIGINT AS file_count, list_sort(list(file_path)) AS paths
FROM reg
WHERE FileHash IS NOT NULL
GROUP BY FileHash
HAVING count(*) >= 2
