"""Parsing of 1-Wire thermometer payloads and device IDs.

The Linux kernel exposes a thermometer reading as two lines::

    73 01 4b 46 7f ff 0d 10 41 : crc=41 YES
    73 01 4b 46 7f ff 0d 10 41 t=23187

The wide table and the text logs use different parsing rules, which only disagree on malformed
payloads. Both are kept so that new rows and log lines stay consistent with existing data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Power-on reset value, reported before the thermometer's first conversion.
POWER_ON_CELSIUS = 85.0

# Covers all outdoor and heat pump temperatures while excluding device error values.
VALID_CELSIUS_RANGE = (-40.0, 80.0)

DEVICE_ID = r"[0-9a-f]{2}-[0-9a-f]{12}"
LOGGED_CELSIUS = DecimalType(7, 2)

_THOUSANDTHS = r"(-?[0-9]{1,8})"
_TENTH_FIELD_OF_LINE_TWO = (
    rf"\A[^\n]*+\n(?:[^ \n]*+ ){{9}}[^ \n]{{2}}{_THOUSANDTHS}(?:[ \n]|\z)"
)
_AFTER_FIRST_EQUALS = rf"\A[^=]*+={_THOUSANDTHS}(?:=|\z)"


def _extract_int(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("int")


def celsius(payload: Column | str) -> Column:
    """Parse the wide table's Celsius value from the tenth field of line two; null if malformed."""
    return _extract_int(payload, _TENTH_FIELD_OF_LINE_TWO) / 1000


def logged_celsius(payload: Column | str) -> Column:
    """Parse the text logs' Celsius value from the last line, truncated to two decimal places."""
    last_line = F.substring_index(F.regexp_replace(payload, r"\n\z", ""), "\n", -1)
    hundredths = (_extract_int(last_line, _AFTER_FIRST_EQUALS) / 10).cast("int")
    return (hundredths.cast("decimal(7,0)") / 100).cast(LOGGED_CELSIUS)


def checksum_ok(payload: Column | str) -> Column:
    """Return the kernel's CRC check result from the end of line one, or null if absent."""
    first_line = F.substring_index(payload, "\n", 1)
    return F.when(first_line.endswith("YES"), True).when(
        first_line.endswith("NO"), False
    )


def mask_invalid_temperature(column: str) -> Column:
    """Replace temperatures outside ``VALID_CELSIUS_RANGE`` with null."""
    return F.when(F.col(column).between(*VALID_CELSIUS_RANGE), F.col(column))


def topic_of(device_id: Column | str) -> Column:
    """The device's name in the message feed: ``28-0123456789ab`` is ``AB8967452301``.

    A malformed id gives null.
    """
    serial = F.translate(F.substring_index(device_id, "-", -1), "abcdef", "ABCDEF")
    serial_bytes = F.regexp_extract_all(serial, F.lit("(..)"))
    is_valid = F.regexp_like(device_id, F.lit(rf"(?i)\A{DEVICE_ID}\z"))
    return F.when(is_valid, F.array_join(F.reverse(serial_bytes), ""))
