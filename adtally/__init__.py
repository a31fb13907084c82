"""Marketing acquisition analytics on PySpark, from raw ad, event and billing feeds to ROAS."""

from adtally.models.graph import Models
from adtally.plans.warehouse import Warehouse
from adtally.settings import Settings
from adtally.sources.tables import Sources

__all__ = ["Models", "Settings", "Sources", "Warehouse"]
