"""Storage for job outputs: versioned Parquet tables and shared scratch space."""
