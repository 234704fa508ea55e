"""Record ingestion and maintenance of the formatted and flattened tables."""
