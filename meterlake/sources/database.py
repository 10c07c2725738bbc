"""Read and write the wide readings table in a relational database over JDBC.

The SQL is limited to the subset common to MariaDB, MySQL and Derby. Timestamps are transferred
as UTC strings and numbers, because JDBC timestamps are converted through the system time zone
and lose an hour at DST transitions. If the database has a session time zone, set it to UTC in
the URL.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import format_time, as_utc
from meterlake.operators.ordered import assign_poll_seq
from meterlake.operators.reshape import conform_to_schema
from meterlake.schema import POLL_KEY, READINGS_SCHEMA, VALUES
from meterlake.session import materialize
from meterlake.sources.tables import (
    DEFAULT_COLUMNS,
    Scope,
    require_reading_columns,
    with_default_time,
)

SETTING_PREFIX = "spark.meterlake.database."

# An explicit default also stops MariaDB from resetting the timestamp on every row update.
_TIME_COLUMN_DDL = "TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP"

# Building the timestamp from a date and a time of day avoids time zone conversion.
_TIME_FROM_TEXT = "TIMESTAMP(SUBSTR(time, 1, 10), SUBSTR(time, 12, 8))"
_TIME_FIELDS = ("year", "month", "day", "hour", "minute", "second")


def _time_fields(time_expr: str, prefix: str) -> list[str]:
    return [f"{unit.upper()}({time_expr}) AS {prefix}_{unit}" for unit in _TIME_FIELDS]


def _time_range_predicate(start: datetime | None, end: datetime | None) -> str:
    """Build a predicate on the raw column so it can use an index. Bounds are truncated to seconds."""
    bounds = ((">=", start), ("<", end))
    iso_bounds = ((op, as_utc(bound).isoformat()) for op, bound in bounds if bound)
    conditions = [
        f"time {op} TIMESTAMP('{iso[:10]}', '{iso[11:19]}')" for op, iso in iso_bounds
    ]
    return " AND ".join(conditions) or "1 = 1"


def _column_definitions(time_type: str) -> str:
    value_ddl = ", ".join(f"{name} DOUBLE" for name in VALUES)
    return (
        f"site_id BIGINT NOT NULL, seq BIGINT NOT NULL, time {time_type}, {value_ddl}"
    )


@dataclass(frozen=True)
class Database:
    """A single JDBC table. The URL and credentials are excluded from its ``repr``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    table: str = "readings"
    connections: int = 8

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from the ``spark.meterlake.database.*`` settings.

        ``url`` is required; ``table`` and ``connections`` are optional. Any other setting,
        such as ``user`` or ``password``, is passed through as a JDBC option.
        """
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in settings:
            raise ValueError(f"set {SETTING_PREFIX}url")
        url = settings.pop("url")
        table = settings.pop("table", cls.table)
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, table, connections)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _query(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.option("fetchsize", 10_000)
        subquery = f"({query}) chosen"
        return reader.jdbc(
            self.url, subquery, predicates=predicates, properties=self.properties
        )

    def _table_exists(self) -> bool:
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), None, "%", None
            )
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == self.table.lower():
                    return True
        return False

    def create_table(self) -> None:
        """Create the wide table with an index on ``time``, unless the table already exists."""
        if not self._table_exists():
            self.execute(
                f"CREATE TABLE {self.table} ({_column_definitions(_TIME_COLUMN_DDL)})"
            )
            self.execute(f"CREATE INDEX {self.table}_by_time ON {self.table} (time)")

    def append(self, readings: DataFrame) -> None:
        """Append rows atomically, matching columns by name. ``time`` defaults to now.

        A task that is lost just after committing is retried, which would write duplicates. Rows
        are therefore given unique IDs and loaded into a staging table first, from which a single
        statement inserts each row exactly once.
        """
        df = conform_to_schema(with_default_time(readings), READINGS_SCHEMA)
        staging_columns = {
            "time": format_time("time"),
            "load_number": F.monotonically_increasing_id(),
        }
        staging_df = materialize(df.withColumns(staging_columns))
        staging_table = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        column_ddl = _column_definitions("CHAR(19)")
        self.execute(f"CREATE TABLE {staging_table} ({column_ddl}, load_number BIGINT)")
        try:
            writer = staging_df.write.options(
                numPartitions=self.connections, batchsize=10_000
            )
            writer.jdbc(self.url, staging_table, "append", self.properties)
            self._take_over(staging_table, staging_df.count())
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _take_over(self, staging_table: str, expected_count: int) -> None:
        staged_count = self._query(
            f"SELECT COUNT(*) AS n FROM {staging_table}"
        ).first()[0]
        source = (
            staging_table
            if staged_count == expected_count
            else f"(SELECT DISTINCT * FROM {staging_table})"
        )
        other_columns = ", ".join([*POLL_KEY, *VALUES])
        self.execute(
            f"INSERT INTO {self.table} (time, {other_columns})"
            f" SELECT {_TIME_FROM_TEXT}, {other_columns} FROM {source} staged"
        )

    def _time_ranges(self, scope: Scope) -> list[str]:
        """Split ``scope`` into equal time intervals and return one predicate per connection."""
        end = scope.end and scope.end + timedelta(seconds=1)
        min_max_sql = ", ".join(
            _time_fields("MIN(time)", "first") + _time_fields("MAX(time)", "last")
        )
        query = f"SELECT {min_max_sql} FROM {self.table} WHERE {_time_range_predicate(scope.start, end)}"
        row, boundaries = self._query(query).first(), []
        if row[0]:
            # Some databases return fractional seconds.
            min_time, max_time = (
                datetime(*map(int, fields)) for fields in (row[:6], row[6:])
            )
            stride = (max_time - min_time) / self.connections
            boundaries = [min_time + stride * i for i in range(1, self.connections)]
        return [
            _time_range_predicate(*bounds)
            for bounds in pairwise([scope.start, *boundaries, end])
        ]

    def _fetch(self, columns: Sequence[str], scope: Scope = Scope()) -> DataFrame:
        select_exprs = [
            *dict.fromkeys([*columns, "time"]),
            *_time_fields("time", "time"),
        ]
        site_filter = "" if scope.site is None else f" WHERE site_id = {scope.site:d}"
        query = f"SELECT {', '.join(select_exprs)} FROM {self.table}{site_filter}"
        time = F.make_timestamp(
            *(f"time_{unit}" for unit in _TIME_FIELDS), F.lit("UTC")
        )
        df = self._query(query, self._time_ranges(scope)).withColumn("time", time)
        return scope.apply(df).select([F.col(name).alias(name) for name in columns])

    def scan(
        self, columns: Sequence[str] = DEFAULT_COLUMNS, scope: Scope = Scope()
    ) -> DataFrame:
        """Read the table, pushing the column selection and ``scope`` down to the database."""
        require_reading_columns(columns)
        return self._fetch(columns, scope)

    def scan_single_site(self, site_id: int) -> DataFrame:
        """Read a single-site table in either schema as wide rows, adding ``site_id`` and ``seq``."""
        table_columns = {
            name.lower() for name in self._query(f"SELECT * FROM {self.table}").columns
        }
        value_columns = [name for name in VALUES if name in table_columns]
        # Assigning sequence numbers reads the input twice, and the table may grow between reads.
        df = materialize(
            self._fetch(["time", *value_columns]).withColumn("site_id", F.lit(site_id))
        )
        return conform_to_schema(assign_poll_seq(df, value_columns), READINGS_SCHEMA)
