"""Table readers, CSV ingestion and report writers."""
