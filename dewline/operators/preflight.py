"""Validate gateway configs before rollout."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_sort,
    col,
    expr,
    lit,
    map_keys,
    when,
)

from dewline.operators.config_requests import (
    assign_gateway_configs,
    render_gateway_configs,
)
from dewline.operators.configs import check_documents
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

# A gateway cannot download its next config unless the current one sets all of these keys.
DOWNLOAD_KEYS = [
    "remote_cfg_use",
    "remote_cfg_url",
    "remote_cfg_refresh_interval_minutes",
    "remote_cfg_auth_type",
    "remote_cfg_auth_basic_user",
    "remote_cfg_auth_basic_pass",
]


class PreflightResult(NamedTuple):
    """Per-gateway readiness report, violations for every config, and rendered response bodies."""

    report: DataFrame
    audit: DataFrame
    bodies: DataFrame


def run_preflight(
    gateways: DataFrame, gateway_names: DataFrame, configs: DataFrame, rules: DataFrame
) -> PreflightResult:
    """Dry-run a config request for each ``mac`` in ``gateways``.

    A gateway is ``ready`` if its config is valid, explicitly sets all ``DOWNLOAD_KEYS`` and keeps
    downloads enabled. An invalid config affects only the gateways that it is assigned to.
    """
    missing_keys = array_sort(array_except(lit(DOWNLOAD_KEYS), map_keys("document")))
    validated = materialize(
        check_documents(configs, rules).select(
            col("name").alias("config_name"),
            "status",
            "errors",
            when(col("status") == "ok", missing_keys).alias("missing_keys"),
            expr("to_json(document['remote_cfg_use']) = 'true' AS downloads"),
        )
    )
    assigned = materialize(
        assign_gateway_configs(gateways.select("mac"), gateway_names, configs)
    )
    report = lookup_join(assigned, validated, "config_name").selectExpr(
        *assigned.columns,
        "coalesce(status, 'not_found') AS status",
        "bigint(coalesce(array_size(errors), 0)) AS violations",
        "missing_keys",
        "coalesce(array_size(missing_keys) = 0 AND downloads, false) AS ready",
    )
    bodies = render_gateway_configs(assigned, configs, rules, key="mac").filter(
        "status = 'ok'"
    )
    return PreflightResult(
        report,
        validated.selectExpr("config_name AS name", "inline(errors)"),
        bodies.select("mac", "config_name", "body"),
    )
