"""The warehouse, which holds all tables, exports and checkpoints under one root directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.parallel import run_concurrently
from dewline.session import configure
from dewline.sources.exports import LineExport
from dewline.sources.files import Folder, ScratchFolder
from dewline.sources.scratch import scratch_root
from dewline.sources.table import Batch, Table

_IMPORT = Batch("import", 0)


class Warehouse:
    """Device registry, raw measurements, hourly rollups, quarantine, counters and exported points.

    If no path is given, the warehouse uses a new directory in the shared scratch space. No files
    are created until the first write.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure(spark)
        self.own_folder = (
            None if path else ScratchFolder(spark, scratch_root(spark), "warehouse")
        )
        self.path = (self.own_folder or Folder(spark, path)).path
        self.devices = self.table("devices", schemas.DEVICES)
        self.sightings = self.table("sightings", schemas.SIGHTINGS)
        self.counters = self.table("counters", schemas.COUNTERS)
        self.measurements = self.table(
            "measurements", schemas.MEASUREMENTS, "ts", ("device_fk", "ts")
        )
        self.hourly = self.table(
            "hourly", schemas.HOURLY, "ts_hour", ("device_fk", "ts_hour")
        )
        self.quarantine = self.table("quarantine", schemas.QUARANTINE, "received_at")
        self.points = LineExport(spark, f"{self.path}/points")

    def table(
        self,
        name: str,
        schema: schemas.Schema,
        partition_time_column: str | None = None,
        sort_columns: Sequence[str] = (),
    ) -> Table:
        """Return a handle to the named table in this warehouse."""
        return Table(
            self.spark,
            f"{self.path}/tables/{name}",
            schema,
            partition_time_column,
            sort_columns,
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes to."""
        return f"{self.path}/checkpoints/{stream_name}"

    def import_tables(self, **tables: DataFrame) -> "Warehouse":
        """Seed empty tables, keyed by attribute name. Each table is seeded at most once."""
        load_tasks = [
            partial(table.append, df, _IMPORT)
            for name, df in tables.items()
            if not (table := getattr(self, name)).parts()
        ]
        run_concurrently(self.spark, *load_tasks)
        return self

    def unused_folders(self) -> list[str]:
        """List directories no table references. They are safe to delete while no job is running."""
        names = Folder(self.spark, self.path).entries("tables")
        return [
            folder for name in names for folder in self.table(name, {}).unused_folders()
        ]
