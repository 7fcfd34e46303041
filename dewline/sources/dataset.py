"""A directory of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.parallel import repartition_if_small
from dewline.session import configure
from dewline.sources.messages import scan_messages
from dewline.sources.names import NameMaps, read_name_map


class Dataset:
    """Configures the session and reads the input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def log(self) -> DataFrame:
        """The raw broker log, without repartitioning."""
        return scan_messages(self.spark, self.path("gateway_messages"))

    @property
    def messages(self) -> DataFrame:
        """The broker log, repartitioned if small so that parsing runs in parallel."""
        return repartition_if_small(self.log, "message_id")

    @property
    def names(self) -> NameMaps:
        return NameMaps(
            read_name_map(self.spark, self.path("tag_names")),
            read_name_map(self.spark, self.path("gateway_names")),
        )

    @property
    def devices(self) -> DataFrame:
        return self._read("devices", schemas.DEVICES)

    @property
    def measurements(self) -> DataFrame:
        return self._read("measurements", schemas.MEASUREMENTS)

    @property
    def hourly(self) -> DataFrame:
        return self._read("measurements_hourly", schemas.HOURLY)

    @property
    def advertisements(self) -> DataFrame:
        return self._read("advertisements", schemas.ADVERTISEMENTS)

    @property
    def placements(self) -> DataFrame:
        return self._read("tag_placements", schemas.PLACEMENTS)

    @property
    def cooling_units(self) -> DataFrame:
        return self._read("cooling_units", schemas.COOLING_UNITS)

    @property
    def cooling_readings(self) -> DataFrame:
        return self._read("cooling_readings", schemas.COOLING_READINGS)

    @property
    def cooling_repairs(self) -> DataFrame:
        return self._read("cooling_repairs", schemas.COOLING_REPAIRS)

    @property
    def configs(self) -> DataFrame:
        return repartition_if_small(
            self._read("gateway_configs", schemas.CONFIGS), "name"
        )

    @property
    def config_rules(self) -> DataFrame:
        return self._read("config_rules", schemas.CONFIG_RULES)

    @property
    def config_requests(self) -> DataFrame:
        return self._read("config_requests", schemas.CONFIG_REQUESTS)

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(schema)).parquet(self.path(table))
