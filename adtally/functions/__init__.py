"""Column expressions for money, time, campaign ids and raw text parsing."""
