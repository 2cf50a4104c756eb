-- What the decoder returned for each discovered file of each run.
WITH disc AS (
    SELECT l.run_id, l.file_path, bool_and(l.content IS NOT NULL) AS readable
    FROM file_listings l
    JOIN scan_runs r USING (run_id)
    WHERE starts_with(l.file_path, r.root_path || '/')
      AND string_split(l.file_path, '/')[-1] GLOB r.name_pattern
    GROUP BY l.run_id, l.file_path
), dm AS (
    SELECT DISTINCT ON (run_id, file_path) run_id, file_path, error_kind, table_names, metadata_json
    FROM decoded_models
), er AS (
    SELECT run_id, file_path, list(DISTINCT extract_name) AS names,
           count(DISTINCT extract_name || '|' || row_ord) AS n
    FROM extract_records GROUP BY run_id, file_path
)
SELECT disc.run_id, disc.file_path,
       CASE WHEN NOT disc.readable THEN 'Unreadable'
            WHEN dm.run_id IS NULL THEN 'NoAnswer'
            WHEN dm.error_kind IS NULL THEN 'Model'
            ELSE dm.error_kind END AS outcome,
       CASE WHEN disc.readable AND dm.run_id IS NOT NULL AND dm.error_kind IS NULL
            THEN list_sort(list_distinct(coalesce(er.names, []::VARCHAR[])
                 || CASE WHEN dm.table_names IS NOT NULL THEN ['tables'] ELSE []::VARCHAR[] END
                 || CASE WHEN dm.metadata_json IS NOT NULL THEN ['metadata'] ELSE []::VARCHAR[] END))
            ELSE []::VARCHAR[] END AS extracts,
       coalesce(er.n, 0)::BIGINT AS records
FROM disc LEFT JOIN dm USING (run_id, file_path) LEFT JOIN er USING (run_id, file_path)
