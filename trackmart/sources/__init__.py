"""Data ingestion: read files as numbered lines and parse them into typed records with validation errors."""
