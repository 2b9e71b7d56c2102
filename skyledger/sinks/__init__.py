"""Data sinks: keyed Parquet tables, CSV exports, snapshots, the multi-zone data lake and the SQL catalog."""
