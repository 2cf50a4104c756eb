-- Lower-hex SHA-256 of every listed file's bytes; NULL when unreadable.
SELECT DISTINCT run_id, file_path,
       CASE WHEN content IS NULL THEN NULL ELSE sha256(content) END AS FileHash
FROM file_listings
