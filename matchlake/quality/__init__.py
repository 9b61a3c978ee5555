"""Jobs that report on data quality and ingest health."""
