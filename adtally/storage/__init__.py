"""Parquet table storage on any Hadoop-compatible file system."""
