"""Read and write a directory of gateway configs, one ``<name>.json`` file per config.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers
generate their own file names. Tasks therefore access the files directly through Arrow filesystems.
"""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from dewline.schemas import CONFIGS, ddl
from dewline.sources.files import Folder

SUFFIX = ".json"


def _resolve_filesystem(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path, using Spark's default if no scheme is given."""
    scheme, _, path = Folder(spark, folder).path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
    )


def write_gateway_configs(configs: DataFrame, folder: str) -> None:
    """Write each ``(name, raw)`` row to its own file. Task retries are idempotent."""
    filesystem, root = _resolve_filesystem(configs.sparkSession, folder)
    filesystem.create_dir(root)

    def write_partition(rows):
        for name, raw in rows:
            if "/" in name:
                raise ValueError(f"not a file name: {name!r}")
            with filesystem.open_output_stream(f"{root}/{name}{SUFFIX}") as stream:
                stream.write(raw.encode())

    configs.select(*CONFIGS).foreachPartition(write_partition)


def scan_gateway_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Read each config file as an unvalidated ``(name, raw)`` row. Invalid UTF-8 becomes U+FFFD.

    Only the file names are shuffled; each task then reads the files in its partition.
    """
    filesystem, root = _resolve_filesystem(spark, folder)

    def list_names(_):
        entries = filesystem.get_file_info(arrow_fs.FileSelector(root))
        names = [
            entry.base_name.removesuffix(SUFFIX)
            for entry in entries
            if entry.is_file and entry.base_name.endswith(SUFFIX)
        ]
        yield from pa.table({"name": pa.array(names, pa.string())}).to_batches(10_000)

    def read_file(name):
        with filesystem.open_input_stream(f"{root}/{name}{SUFFIX}") as stream:
            return stream.read().decode(errors="replace")

    def read_files(batches):
        for batch in batches:
            contents = [read_file(name) for name in batch["name"].to_pylist()]
            yield batch.append_column("raw", pa.array(contents, pa.string()))

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_names, "name string")
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .mapInArrow(read_files, ddl(CONFIGS))
    )
