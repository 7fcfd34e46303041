"""Text and CSV exports for downstream systems."""

import re

from pyspark.sql import DataFrame, SparkSession

from dewline.sources.files import Folder
from dewline.sources.table import Batch, no_rows


class LineExport:
    """UTF-8 text files under ``<path>/lines``, in one subdirectory per batch.

    Each batch is staged and then atomically renamed into place, so a loader watching the directory
    never sees a partial batch, and retries do not duplicate lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(self, lines: DataFrame, batch: Batch) -> None:
        """Export a DataFrame with one string column, unless the batch was already exported."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", batch.source):
            raise ValueError(
                f"the source of an exported batch names a folder: {batch.source!r}"
            )
        self.folder.publish_folder(
            f"lines/{batch.source}-{batch.number:012d}", lines.write.text
        )

    def read(self) -> DataFrame:
        """Read all exported lines into a single ``value`` column."""
        if not self.folder.exists("lines"):
            return no_rows(self.spark, {"value": "string"})
        return self.spark.read.text(
            self.folder.child("lines"), recursiveFileLookup=True
        )


def export_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV files, each with a header, to a directory that must not exist yet."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
