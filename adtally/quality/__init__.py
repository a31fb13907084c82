"""Data quality checks, profiling and monitoring."""
