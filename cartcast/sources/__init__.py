"""Readers, ingestion jobs, exports and the feature store."""
