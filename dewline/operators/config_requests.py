"""Classify gateway configuration requests, resolve their responses and report request rates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, length, lit, when

from dewline.functions.macs import normalize_mac, slugify
from dewline.functions.strict_json import to_json_text
from dewline.functions.times import EPOCH, to_micros, to_utc
from dewline.operators.configs import FALLBACK_NAME, check_documents, valid_documents
from dewline.operators.names import normalize_macs
from dewline.operators.ordered import WindowFrame, Ordering, total
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

DEFAULT_REFRESH_MINUTES = 60


def classify_config_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and extract the requested ``mac`` or ``url_name``.

    A MAC in the header takes precedence over one in the path. ``name_usable`` is false for a name
    that could allow path traversal outside the config directory.
    """
    stem = r"""IF(endswith(url_segment, '.json'),
        regexp_replace(url_segment, r'(?s)\A(.*?)\.json', '$1'), NULL) AS stem"""
    stem_mac = normalize_mac("stem")
    return (
        requests.distinct()
        .selectExpr("*", stem)
        .withColumns(
            {
                "path_mac": when(length(stem_mac) == 12, stem_mac),
                "own_mac": normalize_mac("header_mac"),
            }
        )
        .selectExpr(
            "request_id",
            "requested_at",
            "IF(header_mac != '', own_mac, path_mac) AS mac",
            "IF(path_mac IS NULL, stem, NULL) AS url_name",
            r"coalesce(url_name RLIKE r'\A[A-Za-z0-9_-]+\z', false) AS name_usable",
        )
    )


def assign_gateway_configs(
    requests: DataFrame, gateway_names: DataFrame, configs: DataFrame
) -> DataFrame:
    """Add ``config_name`` and ``resolved_by`` to classified requests, or other rows with a ``mac``.

    Documents are resolved by gateway label, then by MAC, or by URL name if the request has no MAC.
    Unmatched requests use the fallback. Resolution checks only that a document exists, so an
    invalid document is reported rather than silently skipped.
    """
    config_names = configs.selectExpr("name AS candidate")
    label_matches = (
        normalize_macs(gateway_names)
        .select("mac", slugify("name").alias("candidate"))
        .filter(~col("candidate").isin("", FALLBACK_NAME))
        .join(config_names, "candidate", "left_semi")
        .withColumnRenamed("candidate", "labelled")
    )
    has_fallback = not configs.filter(col("name") == FALLBACK_NAME).isEmpty()
    fallback, resolved_by = (
        (f"'{FALLBACK_NAME}'", "default") if has_fallback else ("NULL", "none")
    )
    path_name = (
        "IF(name_usable, url_name, NULL)" if "url_name" in requests.columns else "NULL"
    )
    return (
        lookup_join(requests, label_matches, "mac")
        .selectExpr("*", f"coalesce(mac, {path_name}) AS candidate")
        .join(
            config_names.selectExpr("candidate", "candidate AS direct"),
            "candidate",
            "left",
        )
        .selectExpr(
            *requests.columns,
            f"coalesce(labelled, direct, {fallback}) AS config_name",
            f"""CASE WHEN labelled IS NOT NULL THEN 'name'
                WHEN direct IS NOT NULL THEN IF(mac IS NULL, 'url', 'mac')
                ELSE '{resolved_by}' END AS resolved_by""",
        )
    )


def render_gateway_configs(
    assignments: DataFrame,
    configs: DataFrame,
    rules: DataFrame,
    key: str = "request_id",
) -> DataFrame:
    """Build the response to each assigned request: ``status``, ``body`` and ``gw_mac``.

    The body is the document without defaults. A missing or empty ``gw_mac`` is filled with the
    requesting gateway's MAC. Parsing and serialisation run once per document, not per request.
    """
    config_mac = "document['gw_mac']"
    other_members = to_json_text(
        "map_filter(document, (member, _) -> member != 'gw_mac')"
    )
    responses = check_documents(configs, rules).selectExpr(
        "name AS config_name",
        "status",
        f"string({config_mac}) AS own_mac",
        f"{to_json_text(config_mac)} AS own_mac_json",
        f"substring({other_members}, 2) AS other_members",
    )
    needs_mac = "mac IS NOT NULL AND coalesce(own_mac, '') = ''"
    mac_member = f"""'"gw_mac":' || IF({needs_mac}, '"' || mac || '"', own_mac_json)
        || IF(other_members = '}}', '', ',')"""
    return lookup_join(assignments, responses, "config_name").selectExpr(
        key,
        "config_name",
        "coalesce(status, 'not_found') AS status",
        f"IF(status = 'ok', IF({needs_mac}, mac, own_mac), NULL) AS gw_mac",
        f"IF(status = 'ok', '{{' || coalesce({mac_member}, '') || other_members, NULL) AS body",
    )


def scan_filter_violations(
    devices: DataFrame, gateway_names: DataFrame, configs: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return registered devices whose tag would be excluded by their gateway's scan filter.

    ``reason`` is ``not_allowed`` for a tag missing from an allowlist, and ``blocked`` for one on
    a blocklist. An empty list filters nothing.
    """
    scan_filters = valid_documents(configs, rules).selectExpr(
        "name AS config_name",
        "coalesce(try_cast(document['scan_filter_allow_listed'] AS BOOLEAN), false) AS allowing",
        "explode(try_cast(document['scan_filter_list'] AS ARRAY<VARIANT>)) AS element",
    )
    element_text = expr(
        "IF(schema_of_variant(element) = 'STRING', string(element), NULL)"
    )
    tag = coalesce(normalize_mac("text"), lit(""))
    filter_entries = materialize(
        scan_filters.withColumn("text", element_text)
        .select("config_name", "allowing", when(isnotnull("text"), tag).alias("tag"))
        .distinct()
    )
    normalized_devices = devices.withColumn("text", col("device_id")).select(
        "id",
        "device_id",
        "gateway_id",
        normalize_mac("gateway_id").alias("mac"),
        tag.alias("tag"),
    )
    assignments = assign_gateway_configs(normalized_devices, gateway_names, configs)
    filter_modes = filter_entries.select("config_name", "allowing").distinct()
    listed_tags = filter_entries.selectExpr("config_name", "tag", "true AS listed")
    return (
        lookup_join(assignments, filter_modes, "config_name", "inner")
        .join(listed_tags, ["config_name", "tag"], "left")
        .filter("allowing = (listed IS NULL)")
        .selectExpr(
            "id",
            "device_id",
            "gateway_id",
            "config_name",
            "IF(allowing, 'not_allowed', 'blocked') AS reason",
        )
    )


def known_gateways(requests: DataFrame, gateway_names: DataFrame) -> DataFrame:
    """Return ``(mac, requests, last_request)`` for each named or requesting gateway."""
    return (
        classify_config_requests(requests)
        .select("mac", "requested_at")
        .unionByName(
            normalize_macs(gateway_names).select("mac"), allowMissingColumns=True
        )
        .filter("mac IS NOT NULL")
        .groupBy("mac")
        .agg(
            expr("count(requested_at) AS requests"),
            expr("max(requested_at) AS last_request"),
        )
    )


def config_poll_report(
    requests: DataFrame,
    gateway_names: DataFrame,
    configs: DataFrame,
    rules: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Report whether each named or requesting gateway is still polling for its configuration.

    ``state`` is ``never``, ``overdue`` after two refresh intervals without a request, or ``ok``.
    """
    gateways = known_gateways(requests, gateway_names)
    intervals = valid_documents(configs, rules).selectExpr(
        "name AS config_name",
        "try_cast(document['remote_cfg_refresh_interval_minutes'] AS BIGINT) AS minutes",
    )
    idle_minutes = (
        f"({to_micros(to_utc(as_of) - EPOCH)} - unix_micros(last_request)) / 6e7"
    )
    assignments = assign_gateway_configs(gateways, gateway_names, configs)
    return lookup_join(assignments, intervals, "config_name").selectExpr(
        "mac",
        "requests",
        "last_request",
        f"IF(minutes > 0, minutes, {DEFAULT_REFRESH_MINUTES}) AS refresh_minutes",
        f"""CASE WHEN requests = 0 THEN 'never'
            WHEN {idle_minutes} > 2D * refresh_minutes THEN 'overdue' ELSE 'ok' END AS state""",
    )


def request_bursts(
    requests: DataFrame,
    limit: int = 100,
    window_duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return each client's peak load over a trailing window and its requests over the rate limit.

    Each request emits +1 on arrival and -1 after ``window_duration``, so a running sum gives the
    load without a self-join.
    """
    ts_us = "unix_micros(requested_at)"
    delta_expr = f"stack(2, {ts_us}, 1, {ts_us} + {to_micros(window_duration)}, -1) AS (at, change)"
    requests = requests.select("request_id", "client_ip", "requested_at")
    deltas = requests.distinct().selectExpr("*", delta_expr)
    ordering = Ordering.fit(
        requests.selectExpr("*", delta_expr), ["client_ip"], "at", "request_id"
    )
    return (
        ordering.running(deltas, WindowFrame.THROUGH_TIES, load=total("change"))
        .filter("change = 1")
        .groupBy("client_ip")
        .agg(
            expr("count(*) AS requests"),
            expr("max(load) AS peak_load"),
            expr(f"count_if(load > {limit}) AS over_limit"),
            expr(f"min(IF(load > {limit}, requested_at, NULL)) AS first_over"),
        )
    )
