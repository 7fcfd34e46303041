"""Register table directories as external tables in the Spark catalog."""

from collections.abc import Mapping
from datetime import date
from hashlib import sha256

from pyspark.sql import SparkSession

from dewline.functions.sql_text import string_literal
from dewline.schemas import Schema, ddl
from dewline.sources.files import Folder

# Identifies the directory that owns a catalog table. Stores a hash because Spark may redact paths.
_OWNER_PROPERTY = "dewline.folder"


def path_digest(path: str) -> str:
    return sha256(path.encode()).hexdigest()[:12]


class ExternalTables:
    """Manages the external catalog tables backed by one table directory.

    Each ``<database>.<table>`` name is recorded in the directory so later writers can discover it.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark, self._folder = spark, folder

    def create(
        self, name: str, schema: Schema, subdir: str, partition_by_day: bool
    ) -> None:
        """Create an external table located at ``subdir`` if it does not exist."""
        self._folder.make(subdir)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_identifier(name)} ({ddl(schema)}) USING parquet"
            f" {'PARTITIONED BY (day date)' if partition_by_day else ''}"
            f" LOCATION {string_literal(self._folder.child(subdir))}"
            f" TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{path_digest(self._folder.path)}')"
        )
        if not self._is_own(_identifier(name)):
            raise ValueError(
                f"{name} already exists and does not belong to this warehouse"
            )
        self._folder.make(f"published/{name}")

    def point_at(self, subdirs_by_day: Mapping[date | None, str]) -> None:
        """Update partition locations in the catalog. Each day is switched in a single statement."""
        sql = self._spark.sql
        for table in filter(
            self._is_own, map(_identifier, self._folder.entries("published"))
        ):
            partitions = {
                day: f"PARTITION (day = '{day}')" for day in subdirs_by_day if day
            }
            if partitions:
                sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions.values())}"
                )
            for day, subdir in subdirs_by_day.items():
                if not subdir.startswith("data/"):
                    location = string_literal(self._folder.child(subdir))
                    sql(
                        f"ALTER TABLE {table} {partitions.get(day, '')} SET LOCATION {location}"
                    )
            self._spark.catalog.refreshTable(table)

    def _is_own(self, table: str) -> bool:
        if not self._spark.catalog.tableExists(table):
            return False
        (owner,) = self._spark.sql(
            f"SHOW TBLPROPERTIES {table} ('{_OWNER_PROPERTY}')"
        ).collect()
        return owner.value == path_digest(self._folder.path)


def _identifier(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))
