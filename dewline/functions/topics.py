"""Match MQTT topic filters and extract ids from ``sensor/<gateway>/<tag>`` topics."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

STATUS_SUFFIX = "gw_status"


def topic_filter_to_regex(topic_filter: str) -> str:
    """Convert an MQTT topic filter to a regular expression.

    ``+`` matches one level and a trailing ``#`` matches zero or more levels. A filter that starts
    with a wildcard does not match the broker's ``$`` system topics.
    """
    levels = topic_filter.split("/")
    is_multi_level = levels[-1] == "#"
    prefix = levels[:-1] if is_multi_level else levels
    if not topic_filter or any(
        level != "+" and re.search("[+#]", level) for level in prefix
    ):
        raise ValueError(f"invalid topic filter: {topic_filter!r}")
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in prefix
    )
    if is_multi_level:
        pattern += "(?:/.*)?" if prefix else ".*"
    system_topic_guard = r"(?!\$)" if levels[0] in ("+", "#") else ""
    return rf"(?s)\A{system_topic_guard}{pattern}\z"


def matches_filter(topic_filter: str) -> Column:
    """Check whether the ``topic`` column matches ``topic_filter``."""
    return col("topic").rlike(topic_filter_to_regex(topic_filter))


def extract_topic_id(level: int) -> Column:
    """Extract the zero-based ``level`` of ``topic``, keeping only hex digits and colons."""
    return expr(
        f"regexp_replace(split_part(topic, '/', {level + 1}), '[^0-9A-Fa-f:]', '')"
    )
