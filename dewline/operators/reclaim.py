"""Reclaim storage used by deleted rows and audit the remaining data files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from dewline.schemas import ddl
from dewline.sources.table import Table
from dewline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ReclaimStats(NamedTuple):
    files: int
    bytes: int


def reclaim_storage(warehouse: Warehouse) -> ReclaimStats:
    """Delete unreferenced folders from a warehouse created by this run.

    Committed changes are completed first and live folders are never touched, so an interruption
    loses no data. Requires exclusive access to the warehouse. Raises ``ValueError`` if it was
    opened by path; in that case, use ``Warehouse.unused_folders`` to list folders to remove.
    """
    if warehouse.own_folder is None:
        raise ValueError(
            f"{warehouse.path} was not made by this run, so nothing in it is deleted"
        )
    folder_stats = [
        warehouse.own_folder.delete(path) for path in warehouse.unused_folders()
    ]
    freed = ReclaimStats(
        sum(files for files, _ in folder_stats), sum(size for _, size in folder_stats)
    )
    log.info("freed %d files of %d bytes", *freed)
    return freed


def rows_on_disk(table: Table) -> DataFrame:
    """Count rows, files and bytes per day in a date-partitioned table, including stale files."""
    table.folder.make("data")
    all_rows = table.spark.read.schema(ddl(table.schema)).parquet(
        table.folder.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    day = to_date(table.dated_by).alias("day")
    return (
        all_rows.groupBy(day, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy("day")
        .agg(
            expr("sum(count) AS rows_on_disk"),
            expr("count(*) AS files"),
            expr("sum(file_size) AS bytes"),
        )
    )
