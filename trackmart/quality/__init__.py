"""Data quality: quality gates, constraint checks, profiling, and audits of files, deliveries and catalog matching."""
