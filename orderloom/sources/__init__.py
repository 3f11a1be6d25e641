"""Data sources and sinks: CSV ingestion, Parquet tables and job output namespaces."""
