"""Jobs that ingest CSV files and validate the extract."""
