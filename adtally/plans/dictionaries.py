"""Store the account map and the label history tables."""

from pyspark.sql import DataFrame

from adtally.analytics import labels
from adtally.operators.assertions import require_empty
from adtally.plans.upkeep import adopt
from adtally.plans.warehouse import DICTIONARY, Warehouse
from adtally.quality.data_tests import validate_account_map
from adtally.sources.feeds import ACCOUNT_MAP
from adtally.storage.table import Layout


def load_account_map(
    warehouse: Warehouse, account_map: DataFrame, *, strict: bool = True
) -> DataFrame:
    """Overwrite the stored account map with the unmodified input and return its validation errors.

    If ``strict`` is set, any validation error raises ``CheckFailed`` after the map is written.
    """
    adopt(warehouse, ACCOUNT_MAP, account_map)
    validation_errors = validate_account_map(warehouse[ACCOUNT_MAP])
    if strict:
        require_empty(validation_errors, "account map")
    return validation_errors


def apply_map_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Store snapshots by date, then rebuild and return the account history from all snapshots.

    Snapshots may arrive in any order. A redelivered snapshot overwrites its date partition.
    """
    snapshot_table = warehouse.table(
        DICTIONARY, "account_map_snapshots", Layout("snapshot_date")
    )
    snapshot_table.replace_days(snapshots, snapshot_table.days_of(snapshots))
    history_table = warehouse.table(DICTIONARY, "account_map_history")
    history_table.overwrite(labels.account_map_history(snapshot_table.read()))
    return history_table.read()


def store_campaign_history(warehouse: Warehouse, spend: DataFrame) -> DataFrame:
    """Rebuild and return the full campaign label history, as restatements can change any row."""
    history_table = warehouse.table(DICTIONARY, "campaign_label_history")
    history_table.overwrite(labels.campaign_label_history(spend))
    return history_table.read()
