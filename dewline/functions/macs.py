"""Normalize MAC addresses and labels for use as join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, upper


def normalize_mac(mac: Column | str) -> Column:
    """Normalize a MAC address to uppercase hex digits, or null if it contains none."""
    return nullif(regexp_replace(upper(mac), "[^0-9A-F]", ""), lit(""))


def slugify(label: Column | str) -> Column:
    """Convert a label to a lowercase file name, replacing each whitespace run with a hyphen."""
    return lower(regexp_replace(label, r"(?U)\s+", "-"))
