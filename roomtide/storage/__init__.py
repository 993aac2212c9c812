"""Output storage: Parquet tables, databases, exports and shared scratch space."""
