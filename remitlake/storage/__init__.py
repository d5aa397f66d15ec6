"""Storage layer: atomically published Parquet tables, catalog views and scratch space."""
