"""Streaming ingestion of files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.ingest import ingest_lines
from adtally.plans.warehouse import Warehouse
from adtally.sources.lines import mark_first_lines, with_source_file
from adtally.storage.scratch import Scratch
from adtally.streaming.runner import DRAIN, Pace


def start_ingest(
    warehouse: Warehouse, landing_root: str, pace: Pace = DRAIN
) -> StreamingQuery:
    """Watch the landing zone and append each new file to its feed's raw table, exactly once.

    Files must appear atomically, as they do on an object store or when they are moved into place.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(warehouse.spark, "landed") as scratch:
            ingest_lines(warehouse, mark_first_lines(batch_df, scratch))

    lines_df = (
        pace.reader(warehouse.spark)
        .option("recursiveFileLookup", True)
        .text(landing_root)
    )
    return pace.start(
        with_source_file(lines_df),
        ingest_batch,
        f"{warehouse.folder.path}/checkpoints/ingest",
    )
