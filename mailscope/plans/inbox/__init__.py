"""Ingestion from mailboxes to published records, end to end and as individual stages."""
