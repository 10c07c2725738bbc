"""Helpers for reading uploads as streams and starting streaming queries."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.schema import INPUT_SCHEMAS
from meterlake.sources.files import SharedPath

DEFAULT_PERIOD_S = 60


class MicroBatch(NamedTuple):
    """Micro-batch metadata. ``id`` keeps increasing across checkpoints, while ``number`` resets.

    A batch retried after a failure has ``repeated`` set and reuses the id of its first attempt.
    """

    number: int
    id: int
    repeated: bool = False


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval of a streaming query.

    With a period of 0, the query processes all available data and stops.
    """

    checkpoint: str
    period_s: int = DEFAULT_PERIOD_S

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if not self.period_s:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.period_s} seconds").start()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` per batch. After a failure, the last is retried."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            marker_file = (
                SharedPath(batch_df.sparkSession, self.checkpoint) / "last-begun"
            )
            last_number, last_id = map(int, marker_file.read_bytes().split() or (-1, 0))
            if batch_number == last_number:
                return handler(
                    batch_df, MicroBatch(batch_number, last_id, repeated=True)
                )
            batch = MicroBatch(batch_number, max(last_id + 1, time.time_ns() // 1000))
            marker_file.write_bytes(f"{batch.number} {batch.id}".encode())
            handler(batch_df, batch)

        return self.start(stream.writeStream.foreachBatch(process_batch))


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream files from ``input_dir`` recursively, using the input schema of ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).format(file_format)
    reader = reader.options(timeZone="UTC", recursiveFileLookup=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(input_dir)
