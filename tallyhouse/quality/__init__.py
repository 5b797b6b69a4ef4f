"""Data quality checks for key constraints that the reports rely on but Parquet cannot enforce."""
