"""Builders for small test tables. All ids, device numbers and values are synthetic."""

import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake.schema import INPUT_SCHEMAS, METERS, QUANTITIES
from meterlake.sources.catalog import Catalog

# Register addresses, in the same order as QUANTITIES.
ADDRESSES = dict(
    zip(QUANTITIES, (20, 14, 16, 18, 22, 24, 26, 28, 30, 32, 34, 256, 258, 260, 262))
)
CATALOG = Catalog(ADDRESSES, METERS)


def at(iso_time: str, offset_s: float = 0) -> datetime:
    return datetime.fromisoformat(iso_time).replace(tzinfo=UTC) + timedelta(
        seconds=offset_s
    )


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow. ``site_id`` defaults to 1, and other ids to the row index."""
    defaults = (
        {"site_id": 1, "seq": i, "line_id": i, "file_name": ""}
        for i in range(len(rows))
    )
    records = [default | row for default, row in zip(defaults, rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), INPUT_SCHEMAS[name])


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, "readings", rows)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write every input table. Omitted tables are empty, except for the default catalog."""
    catalog_tables = {
        "registers": [
            {"quantity": q, "address": a, "size": 2} for q, a in ADDRESSES.items()
        ],
        "meters": [{"meter": 1, "role": "heat_pump"}, {"meter": 2, "role": "house"}],
    }
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        rows = (catalog_tables | tables).get(name, [])
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps; ``collect`` would use local time."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect_dicts(selected_df.orderBy(selected_df.columns))
    ]


def words(value: float) -> list[int]:
    return list(struct.unpack(">HH", struct.pack(">f", value)))


def make_poll_frames(
    seq: int, time: datetime, value: float, site_id: int = 1
) -> list[dict]:
    """Build the 30 register frames of a complete poll, all with the same value."""
    poll = {"site_id": site_id, "seq": seq, "time": time, "words": words(value)}
    return [
        poll | {"meter": m, "address": a} for a in ADDRESSES.values() for m in METERS
    ]


def make_dump_text(millidegrees: int | str, crc_status: str = "YES") -> str:
    scratchpad = "73 01 4b 46 7f ff 0d 10 41"
    return f"{scratchpad} : crc=41 {crc_status}\n{scratchpad} t={millidegrees}\n"
