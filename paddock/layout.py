"""Where the three layers live: raw, processed and presentation.

A :class:`Lakehouse` names one catalog database per layer, each with its own
folder under a root path. Tables are catalog tables stored as Parquet under
those folders, so they can be read by name (``spark.table``) or by path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = ("raw", "processed", "presentation")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Lakehouse:
    """Root folder plus database names of the three layers."""

    root: str
    raw_db: str = "raw"
    processed_db: str = "processed"
    presentation_db: str = "presentation"

    def database(self, layer: str) -> str:
        return {"raw": self.raw_db, "processed": self.processed_db, "presentation": self.presentation_db}[layer]

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.location(layer)}/{name}"

    def state_path(self, name: str) -> str:
        """Folder for job bookkeeping such as the completed-delivery log."""
        return f"{self.root.rstrip('/')}/_state/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def ensure(self, spark: SparkSession, layer: str) -> str:
        """Create the layer's database with its location when it is missing."""
        bound_listing(spark)
        db = self.database(layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.location(layer)}'")
        return db


def bound_listing(spark: SparkSession) -> None:
    """List the folders of partitioned tables in a few tasks per core, unless the session names another number.

    Spark otherwise starts a task for nearly every folder (up to 10,000), each time a table with a folder
    per race is written or read. Starting them takes far longer than the listing itself.
    """
    if not spark.conf.get(LISTING_TASKS, None):
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def run_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A fresh lakehouse for one run of a job, under the session's warehouse folder.

    Each run gets its own root and database names, so runs in one session (or
    in sessions sharing a catalog) never see each other's tables.
    """
    token = uuid.uuid4().hex[:10]
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Lakehouse(
        root=f"{base}/paddock_runs/{label}_{token}",
        raw_db=f"raw_{token}",
        processed_db=f"processed_{token}",
        presentation_db=f"presentation_{token}",
    )
