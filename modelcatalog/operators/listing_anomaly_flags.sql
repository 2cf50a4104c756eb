-- Suspicious listing entries per run and path.
WITH g AS (
    SELECT run_id, file_path, count(*) AS n, max(modified_at) AS newest, min(modified_at) AS oldest,
           min(file_size) AS smallest, bool_or(content IS NULL) AS unreadable
    FROM file_listings
    GROUP BY run_id, file_path
), f AS (
    SELECT g.run_id, g.file_path,
           list_sort(list_filter([
               CASE WHEN g.newest > r.started_at THEN 'future_time' END,
               CASE WHEN g.oldest < TIMESTAMP '1990-01-01' THEN 'old_time' END,
               CASE WHEN g.smallest = 0 THEN 'empty' END,
               CASE WHEN g.unreadable THEN 'unreadable' END,
               CASE WHEN g.n > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS anomalies
    FROM g LEFT JOIN scan_runs r USING (run_id)
)
SELECT * FROM f WHERE len(anomalies) > 0
