"""Data quality: declared tests, raw row quarantine, source monitoring and reconciliation."""
