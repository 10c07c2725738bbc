"""Column names and declared schemas of the input tables.

The wide table keeps the German column names that deployed collectors already write.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

OUTDOOR = "aussentemperatur"
SUPPLY = "vorlauftemperatur"
RETURN = "ruecklauftemperatur"
HOT_WATER = "warmwassertemperatur"
CIRCULATION = "zirkulationsruecklauf"
BOILER_ROOM = "heizungsraum"
TEMPERATURES = (OUTDOOR, SUPPLY, RETURN, HOT_WATER, CIRCULATION, BOILER_ROOM)

# Series names that routing rules assign to thermometers in the message feed.
OUTDOOR_SERIES = "Außentemperatur"
SUPPLY_SERIES = "Vorlauftemperatur"
RETURN_SERIES = "Rücklauftemperatur"

# Quantities measured by a three-phase meter, in the column order of the wide table.
QUANTITIES = (
    "frequency",
    "l1_voltage",
    "l2_voltage",
    "l3_voltage",
    "l1_current",
    "l2_current",
    "l3_current",
    "total_power",
    "l1_power",
    "l2_power",
    "l3_power",
    "total_energy",
    "l1_energy",
    "l2_energy",
    "l3_energy",
)
PHASES = ("l1", "l2", "l3")

# Bus IDs: meter 1 measures the heat pump and meter 2 the household.
METERS = (1, 2)
HEAT_PUMP_POWER = "total_power_1"
HOUSE_POWER = "total_power_2"
HEAT_PUMP_ENERGY = "total_energy_1"
HOUSE_ENERGY = "total_energy_2"
TOTAL_COUNTERS = (HEAT_PUMP_ENERGY, HOUSE_ENERGY)
HOUSE_PHASE_COUNTERS = tuple(f"{phase}_energy_2" for phase in PHASES)

CHANNELS = tuple(f"{quantity}_{meter}" for meter in METERS for quantity in QUANTITIES)
COUNTERS = tuple(channel for channel in CHANNELS if "_energy_" in channel)
DELTAS = ("delta_time", "delta_total_energy_1", "delta_total_energy_2")

# Six columns were appended to the wide table schema later; older files and exports lack them.
ORIGINAL_VALUES = (OUTDOOR, SUPPLY, RETURN, *CHANNELS)
ADDED_VALUES = (HOT_WATER, CIRCULATION, BOILER_ROOM, *DELTAS)
VALUES = ORIGINAL_VALUES + ADDED_VALUES

POLL_KEY = ("site_id", "seq")

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(required: dict[str, DataType], **optional: DataType) -> StructType:
    """Build a schema of non-nullable columns followed by nullable ones."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in required.items()
        ]
        + [StructField(name, data_type) for name, data_type in optional.items()]
    )


def double_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


POLL_FIELDS = {"site_id": LONG, "seq": LONG, "time": TIMESTAMP}

READINGS_SCHEMA = build_schema(POLL_FIELDS, **double_fields(VALUES))

INPUT_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "register_frames": build_schema(
        POLL_FIELDS | {"meter": LONG, "address": INT}, words=ArrayType(INT)
    ),
    "w1_dumps": build_schema(POLL_FIELDS | {"device_id": STRING}, payload=STRING),
    "sensor_messages": build_schema(
        {"site_id": LONG, "time": TIMESTAMP}, topic=STRING, payload=DOUBLE
    ),
    "log_lines": build_schema(
        {"line_id": LONG, "site_id": LONG, "file_name": STRING, "line": STRING}
    ),
    "export_lines": build_schema({"line_id": LONG, "site_id": LONG, "line": STRING}),
    "sensors": build_schema(
        {"site_id": LONG, "device_id": STRING, "measurement": STRING}
    ),
    "route_rules": build_schema(
        {"site_id": LONG, "topic": STRING, "measurement": STRING}
    ),
    "setting_changes": build_schema(
        {"change_id": LONG, "site_id": LONG}, valid_from=DATE, note=STRING
    ),
    "appliance_wiring": build_schema(
        {"site_id": LONG, "appliance": STRING}, phase=STRING
    ),
    "registers": build_schema({"quantity": STRING, "address": INT, "size": INT}),
    "meters": build_schema({"meter": LONG, "role": STRING}),
}
