"""Persist trained models and their evaluation metrics in a warehouse."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from adtally.plans.warehouse import CHECKS, Warehouse
from adtally.storage.folders import Folder

log = logging.getLogger(__name__)

_LATEST_VERSION_FILE = "latest.json"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version and mark it as the latest, retaining earlier versions."""
    versions_folder = _get_versions_folder(warehouse, name)
    version = uuid4().hex
    model.save(f"{versions_folder.path}/{version}")
    versions_folder.write_note(_LATEST_VERSION_FILE, version)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of a saved model."""
    versions_folder = _get_versions_folder(warehouse, name)
    if (version := versions_folder.read_note(_LATEST_VERSION_FILE)) is None:
        raise FileNotFoundError(f"no model has been stored at {versions_folder.path}")
    return PipelineModel.load(f"{versions_folder.path}/{version}")


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Log a model's single row of holdout metrics and write it to ``checks/<name>_accuracy``."""
    table = warehouse.table(CHECKS, f"{name}_accuracy")
    table.overwrite(metrics)
    log.info("%s on held-out data: %s", name, table.read().first().asDict())


def _get_versions_folder(warehouse: Warehouse, name: str) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.folder.path}/predictions/{name}")
