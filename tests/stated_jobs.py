"""Parity test cases that pair Spark jobs with their reference SQL queries."""

from collections.abc import Callable
from typing import NamedTuple

from dewline.plans import (
    dashboards,
    fleet,
    messages,
    monitoring,
    network,
    streams,
)
from tests.compare import assert_matches_sql


class SqlParityCase(NamedTuple):
    """A job, its reference query name (if different), and columns the SQL leaves unspecified."""

    job: Callable
    statement: str | None = None
    free: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.job.__name__

    def check(self, spark, data_dir: str) -> None:
        result = self.job(spark, data_dir)
        assert_matches_sql(result, self.statement or str(self), data_dir, self.free)


# These jobs use a different code path when a group exceeds the per-task row limit.
SPLITTING = [
    SqlParityCase(dashboards.resample_readings),
    SqlParityCase(dashboards.rolling_temperature),
    SqlParityCase(fleet.request_bursts),
    SqlParityCase(monitoring.temperature_excursions),
    SqlParityCase(monitoring.greenhouse_vpd_bands),
    SqlParityCase(monitoring.indoor_outdoor_humidity),
    SqlParityCase(monitoring.tilt_changes),
    SqlParityCase(monitoring.hourly_movement),
    SqlParityCase(monitoring.dedupe_across_gateways),
    SqlParityCase(monitoring.stuck_sensors),
    SqlParityCase(monitoring.reporting_gaps),
    SqlParityCase(monitoring.packet_loss),
    SqlParityCase(network.gateway_clock_offsets),
    SqlParityCase(network.gateway_outages),
    SqlParityCase(streams.stream_drop_redeliveries, "first_deliveries"),
    SqlParityCase(streams.stream_excursion_alerts, "excursion_alerts"),
]
