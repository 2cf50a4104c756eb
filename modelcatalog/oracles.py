"""SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file lives beside the code of the query it describes and is
named for what it computes; it reads the input tables as views named after
them. Tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Query name -> SQL file, relative to the package.
SQL_FILES: dict[str, str] = {
    "discover_files": "sources/discovered_files.sql",
    "file_attributes": "sources/discovered_file_attributes.sql",
    "content_hash": "sources/listed_content_hashes.sql",
    "scan_order": "sources/scan_positions.sql",
    "assign_file_ids": "operators/first_registration_ids.sql",
    "listing_anomalies": "operators/listing_anomaly_flags.sql",
    "duplicate_report_content": "operators/duplicate_content_groups.sql",
    "run_change_counts": "operators/run_change_tallies.sql",
    "rename_candidates": "operators/rename_pairs.sql",
    "report_version_drift": "operators/resaved_reports.sql",
    "decode_outcomes": "operators/decode_outcome_summary.sql",
    "stream_decode_outcomes": "streaming/decode_outcome_counts.sql",
}


def oracle_queries() -> dict[str, str]:
    return {name: (_HERE / rel).read_text() for name, rel in SQL_FILES.items()}
