"""Structured Streaming jobs that keep tables up to date as feed files arrive.

No watermarks are used, because restated records and installs can arrive arbitrarily late.
Rows are stored in plain Parquet tables partitioned by day, and each micro-batch rewrites only the
affected partitions.
"""
