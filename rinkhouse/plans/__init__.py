"""Jobs composed from operators: ingestion, warehouse builds and analytics."""
