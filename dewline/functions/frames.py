"""Extract and decode the 24-byte frame (format 5) in a hex-encoded Bluetooth advertisement."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, upper

from dewline.schemas import FRAME_METRICS

# Bluetooth company identifier used in tag advertisements.
COMPANY_CODE = 0x0499


class BitField(NamedTuple):
    """A big-endian field whose value is ``raw * step + offset``."""

    first_bit: int
    bits: int
    step: str = "1"
    offset: str = "0"
    signed: bool = False


# Bit position and scaling of each metric in a format 5 frame.
LAYOUT = {
    "data_format": BitField(0, 8),
    "temperature": BitField(8, 16, step="0.005", signed=True),
    "humidity": BitField(24, 16, step="0.0025"),
    "pressure": BitField(40, 16, offset="50000"),
    "acceleration_x": BitField(56, 16, step="0.001", signed=True),
    "acceleration_y": BitField(72, 16, step="0.001", signed=True),
    "acceleration_z": BitField(88, 16, step="0.001", signed=True),
    "battery_voltage": BitField(104, 11, step="0.001", offset="1.6"),
    "tx_power": BitField(115, 5, step="2", offset="-40"),
    "movement_counter": BitField(120, 8),
    "measurement_sequence_number": BitField(128, 16),
}


def extract_frame(advertisement: str, company_code: int = COMPANY_CODE) -> Column:
    """Extract the frame as 48 uppercase hex digits, or null if there is no decodable frame.

    Only the first byte-aligned manufacturer marker is considered.
    """
    marker = "FF" + company_code.to_bytes(2, "little").hex()
    pattern = rf"(?is)\A(?>(?:..)*?{marker})(05[0-9A-F]{{46}})"
    return nullif(upper(regexp_extract(advertisement, pattern, 1)), lit(""))


def _decode(frame: str, field: BitField, sql_type: str) -> Column:
    byte_offset, bit_offset = divmod(field.first_bit, 8)
    mask = (1 << field.bits) - 1
    sign_bit = 1 << (field.bits - 1)
    word = f"int(conv(substring({frame}, {2 * byte_offset + 1}, 4), 16, 10))"
    raw = f"(shiftright({word}, {16 - bit_offset - field.bits}) & {mask})"
    # Tags use the minimum signed or maximum unsigned value as a sentinel for missing data.
    if field.signed:
        value = f"nullif(({raw} ^ {sign_bit}) - {sign_bit}, {-sign_bit})"
    else:
        value = f"nullif({raw}, {mask})"
    return expr(f"CAST({value} * {field.step} + {field.offset} AS {sql_type})")


def decode_frame_metrics(frame: str) -> dict[str, Column]:
    """Decode an ``extract_frame`` column into the eleven metrics, cast to their storage types."""
    return {
        name: _decode(frame, LAYOUT[name], sql_type)
        for name, sql_type in FRAME_METRICS.items()
    }
