"""Physical quantities derived from a single measurement.

Formulas are SQL strings so that DataFrame jobs and the published views share one definition.
Missing inputs and undefined operations produce null, never NaN or infinity.
"""

import re
from collections.abc import Iterable
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame

from dewline.functions.sql_text import without_whole_stage_codegen, unscaled_value

# Magnus coefficients (a, b in deg C), and the saturation vapour pressure at 0 deg C in Pa.
MAGNUS_WATER = (17.625, 243.04)
MAGNUS_ICE = (22.587, 273.86)
SATURATION_PRESSURE_AT_ZERO = 611.2

# Specific gas constants in J/(kg*K).
DRY_AIR_GAS_CONSTANT = 287.058
WATER_VAPOR_GAS_CONSTANT = 461.5

ZERO_CELSIUS = 273.15

PASCALS_PER_UNIT = {
    "hectopascals": "100",
    "millimeters_of_mercury": "133.322",
    "inches_of_mercury": "3386.39",
}

# Discharge curve of the tags' lithium coin cell: (millivolts, percent remaining).
DISCHARGE_CURVE = ((2000, 0), (2500, 25), (2700, 50), (2900, 75), (3000, 100))


def _finite_or_null(value: str) -> str:
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def _magnus_exponent(a: float, b: float) -> str:
    return f"try_divide({a}D * _celsius, {b}D + _celsius)"


def _condensation_point(a: float, b: float, gamma: str) -> str:
    return f"try_divide({b}D * ({gamma}), {a}D - ({gamma}))"


def _axis_angle(axis: str) -> str:
    return (
        f"IF(_norm > 0, degrees(acos(greatest(-1D, least(1D, _{axis} / _norm)))), NULL)"
    )


def _convert_pressure(pascals_per_unit: str) -> str:
    """Convert pressure from pascals to another unit, rounded to four decimal places.

    Uses integer division because decimal division would round twice.
    """
    numerator, denominator = Decimal(pascals_per_unit).as_integer_ratio()
    unscaled = without_whole_stage_codegen(
        f"(pressure * {20_000 * denominator} + {numerator}) DIV {2 * numerator}"
    )
    return f"CAST(try_cast({unscaled} AS DECIMAL(12,0)) * 0.0001 AS DECIMAL(12,4))"


def _battery_percentage() -> str:
    """Compute battery percentage by exact piecewise linear interpolation of the discharge curve."""
    thousandths = " + ".join(
        f"{1000 * (high_pct - low_pct) // (high_mv - low_mv)} * least(greatest(_mv - {low_mv}, 0), {high_mv - low_mv})"
        for (low_mv, low_pct), (high_mv, high_pct) in pairwise(DISCHARGE_CURVE)
    )
    return f"CAST(int({thousandths}) * 0.001 AS DECIMAL(6,3))"


# Intermediate terms shared by the formulas. Each may reference earlier entries.
_TERMS = {
    "_celsius": "double(temperature)",
    "_percent": "double(humidity)",
    "_mv": unscaled_value("battery_voltage", 3),
    "_x": "double(acceleration_x)",
    "_y": "double(acceleration_y)",
    "_z": "double(acceleration_z)",
    "_norm": "sqrt(_x * _x + _y * _y + _z * _z)",
    "_kelvin": f"_celsius + {ZERO_CELSIUS}D",
    "_log_humidity": "ln(_percent / 100)",
    "_over_water": _magnus_exponent(*MAGNUS_WATER),
    "_over_ice": _magnus_exponent(*MAGNUS_ICE),
    "_saturation": f"{SATURATION_PRESSURE_AT_ZERO}D * exp(_over_water)",
    "_dew": _condensation_point(*MAGNUS_WATER, "_log_humidity + _over_water"),
    "_frost": _condensation_point(*MAGNUS_ICE, "_log_humidity + _over_ice"),
    "_vapor": "_saturation * _percent / 100",
}

# The sixteen metrics of the calculated view, in column order.
VIEW_METRICS = {
    "equilibrium_vapor_pressure": _finite_or_null("_saturation"),
    **{
        f"pressure_{unit}": _convert_pressure(pascals)
        for unit, pascals in PASCALS_PER_UNIT.items()
    },
    "vapor_pressure_deficit": _finite_or_null(
        "_saturation * (1 - _percent / 100) / 1000"
    ),
    "temperature_fahrenheit": "CAST(temperature * 1.8 + 32 AS DECIMAL(9,5))",
    "temperature_kelvin": f"CAST(temperature + {ZERO_CELSIUS} AS DECIMAL(8,4))",
    "dew_point": "IF(_celsius >= 0, _dew, NULL)",
    "frost_point": "IF(_celsius >= 0, _dew, _frost)",
    "absolute_humidity": _finite_or_null(
        f"try_divide(1000 * _vapor, {WATER_VAPOR_GAS_CONSTANT}D * _kelvin)"
    ),
    "air_density": _finite_or_null(
        f"try_divide(pressure - _vapor, {DRY_AIR_GAS_CONSTANT}D * _kelvin)"
        f" + try_divide(_vapor, {WATER_VAPOR_GAS_CONSTANT}D * _kelvin)"
    ),
    "acceleration_total": "_norm",
    **{f"acceleration_angle_{axis}": _axis_angle(axis) for axis in "xyz"},
    "battery_percentage": _battery_percentage(),
}

FORMULAS = {
    **VIEW_METRICS,
    # Dew point that is also defined below freezing, where the view reports only the frost point.
    "dew_point_any": "_dew",
    # Battery percentage that is null when the voltage is missing, where the view reports 0.
    "known_percentage": f"IF(_mv IS NULL, NULL, {_battery_percentage()})",
}


def build_select_list(metrics: Iterable[str]) -> list[str]:
    """Build ``expression AS name`` items for the metrics, preceded by the terms they depend on."""
    select_exprs = [f"{FORMULAS[metric]} AS {metric}" for metric in metrics]
    for name, term in reversed(_TERMS.items()):
        if any(re.search(rf"\b{name}\b", expr) for expr in select_exprs):
            select_exprs.insert(0, f"{term} AS {name}")
    return select_exprs


def with_metrics(measurements: DataFrame, *metrics: str) -> DataFrame:
    """Add a column for each named metric in ``FORMULAS``, defaulting to all ``VIEW_METRICS``."""
    return measurements.selectExpr(
        "*", *build_select_list(metrics or VIEW_METRICS)
    ).drop(*_TERMS)
