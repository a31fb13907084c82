"""Reporting settings shared by all models."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Reporting time zone and currency.

    Attributes:
        zone: Time zone that defines reporting day boundaries.
        currency: Reporting currency. Spend in this currency is not converted, and the exchange
            rate feed must be quoted in it.
    """

    zone: str = "America/New_York"
    currency: str = "USD"


DEFAULTS = Settings()
