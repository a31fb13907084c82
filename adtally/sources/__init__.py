"""Data sources: feed definitions, Parquet tables and the landing zone."""
