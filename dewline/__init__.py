"""Dewline: ingestion, storage and analytics for wireless sensor telemetry on Spark.

A *tag* is a sensor, a *gateway* forwards tag readings to a message broker, and a *device* is a
(tag, gateway) pair.
"""

__version__ = "0.1.0"
