"""Jobs for gateway and radio network analysis."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import coverage, gateways, sites, sketches
from dewline.sources.dataset import Dataset


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, tag counts and signal strength by gateway and day, with all subtotals."""
    data = Dataset(spark, data_dir)
    return gateways.fleet_summary(data.measurements, data.devices)


def gateway_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in which gateway has the best reception of each tag."""
    data = Dataset(spark, data_dir)
    return gateways.gateway_handovers(data.measurements, data.devices)


def gateway_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gateway's clock offset and delivery latency."""
    data = Dataset(spark, data_dir)
    return gateways.gateway_clock_offsets(data.measurements, data.devices)


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive gateway downtime from the status messages that ingestion drops."""
    return gateways.gateway_outages(Dataset(spark, data_dir).log)


def gateway_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage lost if each gateway failed, and its best backup gateway."""
    data = Dataset(spark, data_dir)
    return coverage.gateway_coverage(data.measurements, data.devices)


def minimal_gateway_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a minimal set cover: gateways that cover every tag, with none redundant."""
    data = Dataset(spark, data_dir)
    return coverage.minimal_gateway_cover(data.measurements, data.devices)


def gateway_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify physical sites as the connected components of the gateway-tag graph."""
    return sites.gateway_sites(Dataset(spark, data_dir).devices)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, humidity and signal strength percentiles per gateway."""
    data = Dataset(spark, data_dir)
    return sketches.approx_metric_quantiles(data.measurements, data.devices)


def approx_active_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active tags per day and over the trailing week."""
    data = Dataset(spark, data_dir)
    return sketches.approx_active_tags(data.measurements, data.devices)


def approx_flooding_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter topics (at least one percent of all messages), with estimated counts."""
    return sketches.approx_flooding_topics(Dataset(spark, data_dir).log)
