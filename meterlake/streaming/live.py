"""Tables maintained incrementally from a streaming feed.

Sites upload days late. A watermark would drop those rows, and streaming state without one
would grow as large as the table. Instead, each batch is aggregated and appended to a Parquet
table, at a cost proportional to the batch size. Rows with the same key are merged on read and
periodically compacted.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from meterlake.schema import LONG
from meterlake.sources.store import Partitioning, Table
from meterlake.streaming.feeds import MicroBatch, Schedule

# Compaction interval in batches: about hourly, at one batch per minute.
FOLD_EVERY = 60
# Compaction barely shrinks tables with one row per poll, so defer it for most of a day.
DAILY_COMPACTION_BATCHES = 1200


class Ledger(Table):
    """A merge-on-read table whose rows are tagged with their ``batch`` id, or 0 once compacted.

    ``combine`` merges the stored rows into the result. A partition becomes eligible for
    compaction after ``fold_at`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        fold_at: int = FOLD_EVERY // 2,
    ):
        super().__init__(
            spark, path, StructType([*schema]).add("batch", LONG), partitioning
        )
        self._columns = schema.names
        self._combine = combine
        self._fold_at = fold_at

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        self.append(df.withColumn("batch", F.lit(batch.id)))

    def combined(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._combine(self.read(partitions)).select(self._columns)

    def undo(self, batch: MicroBatch) -> None:
        """Roll back any rows written by an earlier attempt at this batch."""
        if partitions := self.parts_of(self.read().filter(F.col("batch") == batch.id)):
            self.replace(
                self.read(partitions).filter(F.col("batch") != batch.id),
                clear=partitions,
            )

    def fold(self) -> None:
        """Compact eligible partitions, replacing their small files with the merged rows."""
        if partitions := [
            partition
            for partition in self.parts()
            if self.writes(partition) >= self._fold_at
        ]:
            self.replace(
                self.combined(partitions).withColumn("batch", F.lit(0)),
                clear=partitions,
            )


class LiveTable(ABC):
    """A ``table`` updated incrementally from selected ``columns`` of the input table ``feed``."""

    table: Table
    further_tables: Sequence[Table] = ()
    feed = "readings"
    columns: Sequence[str] = ("*",)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch. Writes to anything but a ``Ledger`` must be idempotent."""

    def follow(self, stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query that keeps the table up to date from the feed."""
        tables = [table.open() for table in (self.table, *self.further_tables)]
        ledgers = [table for table in tables if isinstance(table, Ledger)]

        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            for ledger in ledgers:
                if batch.repeated:
                    ledger.undo(batch)
                if batch.number % FOLD_EVERY == 0:
                    ledger.fold()
            self.absorb(batch_df, batch)

        return schedule.for_each_batch(stream.select(*self.columns), process_batch)

    def current(self) -> DataFrame:
        """Return the result as of the latest batch."""
        return (
            self.table.combined()
            if isinstance(self.table, Ledger)
            else self.table.read()
        )
