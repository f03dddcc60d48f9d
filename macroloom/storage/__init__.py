"""Storage layer: shared working directories and atomically published Parquet tables."""
