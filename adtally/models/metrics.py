"""Shared definitions of the report's metrics, for use at every grain.

Measures are additive. Ratios are not, and are always computed from the summed measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from adtally.functions.money import MONEY, safe_divide
from adtally.sources.feeds import INTEGER

MEASURES = {
    "spend_usd": MONEY,
    "installs": INTEGER,
    "trials": INTEGER,
    "purchases": INTEGER,
    "gross_revenue": MONEY,
    "refund_amount": MONEY,
    "net_revenue": MONEY,
}
# Customer acquisition cost and return on ad spend, as (numerator, denominator).
RATIOS = {"cac": ("spend_usd", "purchases"), "roas": ("net_revenue", "spend_usd")}


def measure(name: str, value: Column | str) -> Column:
    """Cast and alias a value as the named measure, replacing null with 0."""
    return coalesce(value, lit(0)).cast(MEASURES[name]).alias(name)


def sum_measures(names: Sequence[str] = tuple(MEASURES)) -> list[Column]:
    """Return a sum aggregate for each measure."""
    return [measure(name, F.sum(name)) for name in names]


def ratio_columns(names: Sequence[str] = tuple(RATIOS)) -> list[Column]:
    """Compute ratios from a row's measures. A ratio is null when its denominator is 0."""
    return [safe_divide(*RATIOS[name]).alias(name) for name in names]


def measure_delta(name: str, old: str, new: str) -> Column:
    """Return the change in a measure from struct ``old`` to ``new``; a null struct counts as 0."""
    return measure(
        name, measure(name, f"{new}.{name}") - measure(name, f"{old}.{name}")
    )
