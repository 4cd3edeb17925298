"""Read-only data quality reporting: raw layer profiling and the curated layer audit."""
