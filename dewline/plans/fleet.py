"""Jobs for the fleet's name maps, configuration documents and configuration requests.

When ``documents`` is given, a job reads that directory of ``.json`` files instead of the
``gateway_configs`` table. The directory is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import utc_or_now
from dewline.operators import config_requests, configs, names, preflight
from dewline.sources import config_folder
from dewline.sources.dataset import Dataset
from dewline.sources.scratch import new_scratch_path, materialize


def _load_documents(data: Dataset, config_dir: str | None) -> DataFrame:
    """Load configs from the table or a directory, materializing files for a consistent snapshot."""
    if config_dir is None:
        return data.configs
    return materialize(config_folder.scan_gateway_configs(data.spark, config_dir))


def normalize_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the tag and gateway name maps to one label per canonical MAC."""
    tags, gateways = (
        names.normalize_macs(name_map) for name_map in Dataset(spark, data_dir).names
    )
    return tags.selectExpr("'tag' AS kind", "*").union(
        gateways.selectExpr("'gateway'", "*")
    )


def relabel_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute registry labels from the current name maps and flag stale stored labels."""
    data = Dataset(spark, data_dir)
    return names.relabel_devices(data.devices, data.names)


def scan_gateway_configs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the config documents to a directory, then read them back and summarize each file."""
    config_dir = output or new_scratch_path(spark, "configs")
    config_folder.write_gateway_configs(Dataset(spark, data_dir).configs, config_dir)
    documents = configs.parse_documents(
        config_folder.scan_gateway_configs(spark, config_dir)
    )
    return documents.selectExpr(
        "name", "raw", "root_type", "array_size(map_keys(document)) AS key_count"
    )


def audit_gateway_configs(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Return every schema violation in the fleet's config documents."""
    data = Dataset(spark, data_dir)
    return configs.audit_gateway_configs(
        _load_documents(data, documents), data.config_rules
    )


def apply_config_defaults(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Return each valid document's effective settings, with defaults applied."""
    data = Dataset(spark, data_dir)
    return configs.apply_config_defaults(
        _load_documents(data, documents), data.config_rules
    )


def config_drift(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Report where each document's effective settings differ from the fallback document's."""
    data = Dataset(spark, data_dir)
    return configs.config_drift(_load_documents(data, documents), data.config_rules)


def classify_config_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the gateway or document name that each request targets."""
    requests = Dataset(spark, data_dir).config_requests
    return config_requests.classify_config_requests(requests).drop("requested_at")


def _assign_configs(data: Dataset, documents: DataFrame) -> DataFrame:
    classified = config_requests.classify_config_requests(data.config_requests)
    return config_requests.assign_gateway_configs(
        classified, data.names.gateways, documents
    )


def assign_gateway_configs(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Resolve each request to a config document and report the rule that matched."""
    data = Dataset(spark, data_dir)
    assigned = _assign_configs(data, _load_documents(data, documents))
    return assigned.select("request_id", "mac", "config_name", "resolved_by")


def serve_gateway_configs(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Render each request's response: its validated document with the gateway's MAC filled in."""
    data = Dataset(spark, data_dir)
    config_docs = _load_documents(data, documents)
    return config_requests.render_gateway_configs(
        _assign_configs(data, config_docs), config_docs, data.config_rules
    )


def preflight_config_folder(
    spark: SparkSession,
    data_dir: str,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Dry-run a rollout: report each known gateway's config and whether it could fetch again.

    Writes the per-file audit to ``audit`` and each gateway's response body to ``bodies``.
    """
    data = Dataset(spark, data_dir)
    gateways = config_requests.known_gateways(data.config_requests, data.names.gateways)
    result = preflight.run_preflight(
        gateways,
        data.names.gateways,
        _load_documents(data, documents),
        data.config_rules,
    )
    output = output or new_scratch_path(spark, "preflight")
    result.audit.write.parquet(f"{output}/audit")
    result.bodies.write.parquet(f"{output}/bodies")
    return result.report


def scan_filter_violations(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Find registered tags that their gateway's filter list would exclude."""
    data = Dataset(spark, data_dir)
    return config_requests.scan_filter_violations(
        data.devices,
        data.names.gateways,
        _load_documents(data, documents),
        data.config_rules,
    )


def config_poll_report(
    spark: SparkSession,
    data_dir: str,
    documents: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report which gateways have stopped polling for their configuration or have never polled."""
    data = Dataset(spark, data_dir)
    config_docs = _load_documents(data, documents)
    return config_requests.config_poll_report(
        data.config_requests,
        data.names.gateways,
        config_docs,
        data.config_rules,
        utc_or_now(as_of),
    )


def request_bursts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Report each client's peak request rate and its requests over the per-minute rate limit."""
    return config_requests.request_bursts(
        Dataset(spark, data_dir).config_requests, limit
    )
