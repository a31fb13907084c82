"""Spark ML models for early prediction of outcomes that take weeks to observe."""
