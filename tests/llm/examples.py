"""Hypothesis settings for deterministic examples with no deadline."""

from hypothesis import HealthCheck, settings

slow_test_settings = settings(
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
