"""The sixteen models that transform the raw feeds into the daily report."""
