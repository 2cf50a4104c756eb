"""Report-model catalog on Spark.

Turns a share of business-intelligence report files into a queryable catalog
of their model structure (tables, columns, measures, calculated tables, load
queries, parameters, relationships, storage statistics, metadata and a raw
JSON archive), without ever reading the models' data rows.

The work is expressed as DataFrame jobs: discovery and fingerprinting of the
files of each scan run, decoding through a pluggable decoder, normalisation of
drifting field names into eleven typed tables, validation against the
catalog's limits, and per-file replacement of catalog rows on every rescan.
"""

__version__ = "0.1.0"
