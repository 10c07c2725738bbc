"""Output tables, stored as plain partitioned Parquet that any reader can open.

Writes either append rows or replace partitions using Spark's dynamic partition overwrite. The
overwrite is not atomic, so rows read from the table itself are first staged in ``TABLE/_staged``,
which readers ignore. If a job stops between the two steps, the next job to open the table
completes the overwrite. A table supports only one writer at a time.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.clock import utc_date
from meterlake.operators.ordered import next_non_null
from meterlake.operators.reshape import conform_to_schema
from meterlake.session import CONCURRENT_WRITER_CONF, configured
from meterlake.sources.files import ScratchFolder, SharedPath

DATE_COLUMN = "utc_date"
# Temporary column that holds the partition value of clustered rows until they are written.
PARTITION_COLUMN = "_part"
# This many wide rows take about 200 MB, which a task can sort or group without spilling.
ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 2_000

# Rows are sorted by whichever of these columns the table has, so that time series compress
# well and a site filter can skip Parquet pages.
_SORT_COLUMNS = ("site_id", "time")
_STAGED = "_staged"
# If staged rows have this column, only partitions where it is true for some row are replaced.
_CHANGED = "_changed"
# Holds a staging directory's overwrite arguments. Missing or empty unless the overwrite is pending.
_PENDING_COMMIT_FILE = "_due.json"
# Timestamps compress far better as INT64 microseconds than as Spark's default, INT96.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Partitioning(NamedTuple):
    """A partition column's name and value expression, which must yield a filename-safe string."""

    column: str
    label: Column


def daily_partitioning(time_column: str = "time") -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(DATE_COLUMN, utc_date(time_column).cast("string"))


def monthly_partitioning(date_column: Column | str) -> Partitioning:
    """Partition by a date column truncated to the first day of the month."""
    return Partitioning("month", F.trunc(date_column, "month").cast("string"))


def repartition_by_range(
    rows: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition about ``row_count`` rows by ``columns`` so each partition fits in a task.

    Aggregations and windows whose keys include these columns need no further shuffle.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // _MIN_ROWS_PER_TASK,
    )
    return rows.repartitionByRange(
        max(1, parallelism, math.ceil(row_count / ROWS_PER_TASK)), *columns
    )


class Table:
    """A Parquet directory with a declared schema. Without ``partitioning`` it has one partition.

    In this API, a *part* is a partition value. A job must ``open`` a table before modifying it.
    ``file_options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        file_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._column, self.part = partitioning or ("part", F.lit("all"))
        self._root = SharedPath(spark, self.path)
        self._file_options = dict(file_options or {})

    def open(self, create: bool = True) -> "Table":
        """Validate the directory layout and columns, and complete any interrupted overwrite."""
        if not (create or self._root.exists()):
            raise FileNotFoundError(f"there is no table at {self.path}")
        self._root.make_folder()
        prefixes = ("_", ".", f"{self._column}=")
        if unexpected := [
            name for name in self._root.names() if not name.startswith(prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} holds other data, such as {unexpected[0]}"
            )
        self._require_columns()
        for staging_dir in self._unfinished():
            self._apply(staging_dir)
        return self

    def _require_columns(self) -> None:
        """Allow added columns but reject dropped ones, which mean the job has the wrong path."""
        columns_file = self._root / "_columns"
        stored_columns = columns_file.read_bytes().decode().split()
        if stored_columns == self.schema.names:
            return
        if not stored_columns and (partitions := self.parts()):
            stored_columns = self.spark.read.parquet(
                str(self.folder(partitions[-1]))
            ).columns
        if dropped := [
            name for name in stored_columns if name not in self.schema.names
        ]:
            raise ValueError(
                f"{self.path} is a different kind of table, with columns {dropped}"
            )
        columns_file.write_bytes("\n".join(self.schema.names).encode())

    def folder(self, partition: str) -> SharedPath:
        return self._root / f"{self._column}={partition}"

    def parts(self) -> list[str]:
        prefix = f"{self._column}="
        return [
            name.removeprefix(prefix)
            for name in self._root.names()
            if name.startswith(prefix)
        ]

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``, which are low-cardinality dates or names."""
        return sorted(row[0] for row in rows.select(self.part).distinct().collect())

    def files(self, partition: str) -> list[str]:
        return [
            name
            for name in self.folder(partition).names()
            if not name.startswith(("_", "."))
        ]

    def writes(self, partition: str) -> int:
        """Count the distinct writes that produced a partition's files."""
        return len(
            {re.sub(r"^part-\d+|c\d+\..*", "", name) for name in self.files(partition)}
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or selected partitions. Rows appended after this call are not included."""
        selected = (
            set(self.parts())
            if partitions is None
            else set(self.parts()) & set(partitions)
        )
        if not selected:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = (
            f"{self.path}/{self._column}={partition}" for partition in sorted(selected)
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` belong to."""
        return self.read(self.parts_of(rows) if self.parts() else ())

    def gather(
        self, rows: DataFrame, key_columns: Sequence[str], row_count: int
    ) -> DataFrame:
        """Cluster about ``row_count`` rows so that one shuffle serves both processing and writing.

        Adds ``PARTITION_COLUMN`` and co-locates rows with the same partition value and key.
        """
        return repartition_by_range(
            rows.withColumn(PARTITION_COLUMN, self.part),
            [PARTITION_COLUMN, *key_columns],
            row_count,
        )

    def annotate(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key_columns: Sequence[str],
        column: str,
    ) -> DataFrame:
        """Cluster ``rows`` with ``gather`` and add ``column`` from ``lookup_df`` by partition and key.

        The column is null for unmatched rows and must not be null in ``lookup_df``. Uses a union
        and a window, because a join would need an extra shuffle.
        """
        combined_df = self.gather(
            rows.unionByName(lookup_df, allowMissingColumns=True),
            key_columns,
            rows.count(),
        )
        return (
            combined_df.withColumn("_is_row", F.col(column).isNull())
            .withColumn(
                column,
                F.max(column).over(Window.partitionBy(PARTITION_COLUMN, *key_columns)),
            )
            .filter("_is_row")
            .drop("_is_row")
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        flag_fields = (field for field in rows.schema if field.name == _CHANGED)
        conformed_df = conform_to_schema(
            rows.drop(PARTITION_COLUMN), StructType([*self.schema, *flag_fields])
        )
        return conformed_df.withColumn(self._column, self.part)

    def _arranged(self, rows: DataFrame, clustered: bool) -> DataFrame:
        df = self._labelled(rows)
        if not clustered:
            df = df.hint("rebalance", self._column)
        sort_columns = (name for name in _SORT_COLUMNS if name in self.schema.names)
        return df.sortWithinPartitions(self._column, *sort_columns)

    def _unfinished(self) -> list[SharedPath]:
        staging_root = self._root / _STAGED
        return [
            staging_root / name
            for name in staging_root.names()
            if (staging_root / name / _PENDING_COMMIT_FILE).read_bytes()
        ]

    def _require_finished(self) -> None:
        if self._unfinished():
            raise RuntimeError(
                f"another rewrite of {self.path} is unfinished; run the job again"
            )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        partition_by: str | None = None,
        **options,
    ) -> None:
        with configured(rows.sparkSession, _TIMESTAMP_MICROS_CONF):
            rows.write.options(**self._file_options | options).parquet(
                path, mode, partition_by
            )

    def append(
        self, rows: DataFrame, clustered: bool = False, ordered: bool = False
    ) -> None:
        """Append rows, matching columns by name.

        ``clustered`` skips the shuffle for rows already clustered by partition. ``ordered`` also
        skips the sort: each task must hold few partitions, possibly interleaved but each sorted.
        """
        self._require_finished()
        rows = self._labelled(rows) if ordered else self._arranged(rows, clustered)
        with configured(rows.sparkSession, CONCURRENT_WRITER_CONF if ordered else {}):
            self._write(rows, self.path, "append", self._column)

    def overwrite(
        self, rows: DataFrame, clear: Sequence[str] = (), rows_per_file: int = 0
    ) -> None:
        """Like ``replace`` but without staging, for clustered rows that are persisted elsewhere."""
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": rows_per_file,
        }
        sorted_df = self._arranged(rows, clustered=True)
        self._write(sorted_df, self.path, "overwrite", self._column, **options)
        for partition in set(clear) - set(self.parts_of(rows) if clear else ()):
            self.read(()).write.parquet(str(self.folder(partition)), "overwrite")

    def _apply(self, staging_dir: SharedPath) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(str(staging_dir))
        overwrite_args = json.loads((staging_dir / _PENDING_COMMIT_FILE).read_bytes())
        if "only" in overwrite_args:
            staged_df = staged_df.filter(self.part.isin(overwrite_args.pop("only")))
        # Each staged file is one task's sorted output. Packing several into one task would spill.
        max_partition_bytes = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        with configured(
            self.spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        ):
            self.overwrite(staged_df, **overwrite_args)
        (staging_dir / _PENDING_COMMIT_FILE).write_bytes(b"")

    def replace(
        self,
        rows: DataFrame,
        clear: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        clustered: bool = False,
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite the partitions that ``rows`` belong to, and empty any others listed in ``clear``.

        ``check`` is called with the staged rows and can abort the write by raising.
        """
        self._require_finished()
        staging_dir = ScratchFolder(self._root / _STAGED)
        overwrite_args = {"clear": list(clear), "rows_per_file": rows_per_file}
        try:
            self._write(
                self._arranged(rows, clustered),
                str(staging_dir),
                "error",
                compression="zstd",
            )
            if check:
                check(self.spark.read.schema(self.schema).parquet(str(staging_dir)))
            if _CHANGED in rows.columns:
                overwrite_args["only"] = self.parts_of(
                    self.spark.read.parquet(str(staging_dir)).filter(_CHANGED)
                )
        except Exception:
            staging_dir.discard()
            raise
        (staging_dir / _PENDING_COMMIT_FILE).write_bytes(
            json.dumps(overwrite_args).encode()
        )
        self._apply(staging_dir)
        staging_dir.discard()

    def insert_new(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        clustered: bool = False,
        ordered: bool = False,
    ) -> None:
        """Insert rows whose key does not exist yet. Rows with the same key must share a partition."""
        if self.parts():
            existing_keys = self.read_beside(rows).select(*key_columns).distinct()
            return self.append(rows.join(existing_keys, list(key_columns), "left_anti"))
        self.append(rows, clustered, ordered)

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], prefer: Sequence[Column] = ()
    ) -> None:
        """Insert or update ``rows`` by key. Unchanged partitions are not rewritten.

        For each key, the first incoming or existing row in ``prefer`` order is kept, with ties
        going to incoming rows. Rows with the same key must share a partition. ``rows`` is
        evaluated more than once.
        """
        incoming_df = conform_to_schema(rows, self.schema).withColumn(
            "_given", F.lit(True)
        )
        partition_counts = dict(incoming_df.groupBy(self.part).count().collect())
        existing_df = self.read(partition_counts).withColumn("_given", F.lit(False))
        combined_df = self.gather(
            incoming_df.unionByName(existing_df),
            key_columns,
            sum(partition_counts.values()) + existing_df.count(),
        )
        window = Window.partitionBy(PARTITION_COLUMN, *key_columns).orderBy(
            *prefer, F.desc("_given")
        )
        row_struct = F.struct(*self.schema.names)
        is_incoming = F.col("_given")
        is_changed = is_incoming & ~row_struct.eqNullSafe(
            next_non_null("_stored", window)
        )
        merged_df = (
            combined_df.withColumn("_stored", F.when(~is_incoming, row_struct))
            .withColumns({"_place": F.row_number().over(window), _CHANGED: is_changed})
            .filter(F.col("_place") == 1)
        )
        if not self.parts():
            return self.append(merged_df.select(self.schema.names), clustered=True)
        self.replace(merged_df.select(*self.schema.names, _CHANGED), clustered=True)
