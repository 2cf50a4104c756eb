-- Decoder answers per run and outcome, and those arriving after their run finished.
SELECT d.run_id, coalesce(d.error_kind, 'Model') AS outcome,
       count(*)::BIGINT AS decodes,
       count(*) FILTER (WHERE d.decoded_at > r.finished_at)::BIGINT AS late
FROM decoded_models d LEFT JOIN scan_runs r USING (run_id)
GROUP BY ALL
