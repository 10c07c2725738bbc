"""Read the input tables, and read or append to the wide readings table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from operator import ge, le
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.clock import floor_time, timestamp_literal, utc_date
from meterlake.schema import INPUT_SCHEMAS, READINGS_SCHEMA, SUPPLY
from meterlake.sources.store import DATE_COLUMN, Table, daily_partitioning

DEFAULT_COLUMNS = ("site_id", "seq", "time", SUPPLY)


@dataclass(frozen=True)
class Scope:
    """A filter on site and inclusive time range. Fields left as ``None`` do not filter."""

    site: int | None = None
    start: datetime | None = None
    end: datetime | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the filters whose columns exist in ``df``. They are pushed down to the Parquet scan."""
        if self.site is not None and "site_id" in df.columns:
            df = df.filter(F.col("site_id") == self.site)
        for bound, compare in ((self.start, ge), (self.end, le)):
            if bound and "time" in df.columns:
                df = df.filter(compare(F.col("time"), timestamp_literal(bound)))
            if bound and DATE_COLUMN in df.columns:
                df = df.filter(
                    compare(F.col(DATE_COLUMN), utc_date(timestamp_literal(bound)))
                )
        return df


class Excerpt(NamedTuple):
    """A directory of input tables and the filter to apply when reading them."""

    folder: str
    scope: Scope = Scope()


Folder = str | Excerpt


def scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    scope: Scope = Scope(),
) -> DataFrame:
    """Read a file or directory. Schema columns missing from a file are read as null."""
    df = (
        spark.read.schema(schema)
        .format(file_format)
        .option("timeZone", "UTC")
        .load(path)
    )
    return scope.apply(df).drop(
        *(name for name in df.columns if name not in schema.names)
    )


def as_filtered_folder(folder: Folder) -> Excerpt:
    return folder if isinstance(folder, Excerpt) else Excerpt(folder)


def table_path(folder: Folder, name: str, file_format: str = "parquet") -> str:
    return f"{as_filtered_folder(folder).folder}/{name}.{file_format}"


def load(
    spark: SparkSession, folder: Folder, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the input table ``FOLDER/NAME.parquet``, or ``NAME.json`` and so on."""
    path = table_path(folder, name, file_format)
    return scan(
        spark, path, INPUT_SCHEMAS[name], file_format, as_filtered_folder(folder).scope
    )


def require_reading_columns(columns: Sequence[str]) -> None:
    if unknown := [name for name in columns if name not in READINGS_SCHEMA.names]:
        raise ValueError(f"the wide table has no column {unknown}")


def scan_readings(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    scope: Scope = Scope(),
) -> DataFrame:
    """Read selected columns of a wide table whose files may mix the legacy and current schemas."""
    require_reading_columns(columns)
    return scan(spark, path, READINGS_SCHEMA, scope=scope).select(*columns)


def readings_table(spark: SparkSession, path: str) -> Table:
    """Return the wide table stored at ``path``, partitioned by UTC date."""
    return Table(spark, path, READINGS_SCHEMA, daily_partitioning())


def with_default_time(df: DataFrame) -> DataFrame:
    """Fill a missing or null ``time`` with the current timestamp, truncated to the second."""
    now = floor_time(F.current_timestamp())
    return df.withColumn(
        "time", F.coalesce("time", now) if "time" in df.columns else now
    )


def append_readings(df: DataFrame, table: Table) -> None:
    """Append wide rows as is, matching columns by name. ``time`` defaults to now."""
    table.open().append(with_default_time(df))
