"""Streaming ingestion of uploaded wide rows and meter responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses.captures import label_registers
from meterlake.functions.values import null_columns
from meterlake.operators.reshape import max_aggregates, spread
from meterlake.schema import (
    CHANNELS,
    INT,
    POLL_FIELDS,
    POLL_KEY,
    double_fields,
    build_schema,
)
from meterlake.sources.catalog import Catalog
from meterlake.sources.store import daily_partitioning
from meterlake.sources.tables import readings_table
from meterlake.streaming.feeds import MicroBatch
from meterlake.streaming.live import DAILY_COMPACTION_BATCHES, Ledger, LiveTable


class UploadedReadings(LiveTable):
    """Wide table of deduplicated uploaded polls. Duplicates share a time, and thus a partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = readings_table(spark, path)

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Skip files that end before the batch's earliest time, and keep only keys in the batch.
        is_recent = F.col("time") >= batch_df.select(F.min("time")).scalar()
        join_keys = list(POLL_KEY)
        existing_df = (
            self.table.read_beside(batch_df)
            .filter(is_recent)
            .join(batch_df.select(join_keys), join_keys, "left_semi")
        )
        existing_flags = existing_df.select(*POLL_FIELDS, F.lit(True).alias("_known"))
        new_df = self.table.annotate(
            batch_df, existing_flags, join_keys, "_known"
        ).filter(F.col("_known").isNull())
        self.table.append(new_df.drop("_known").distinct(), clustered=True)


def _with_channels_read(polls: DataFrame) -> DataFrame:
    return polls.withColumn(
        "channels_read", len(CHANNELS) - F.size(null_columns(CHANNELS))
    )


def _aggregate_partial_polls(pieces: DataFrame) -> DataFrame:
    return _with_channels_read(
        pieces.groupBy(*POLL_FIELDS).agg(*max_aggregates(CHANNELS))
    )


class MeterPolls(LiveTable):
    """Meter responses pivoted to one row per poll and time, including incomplete polls."""

    feed = "register_frames"

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog):
        self._catalog = catalog
        schema = build_schema(
            POLL_FIELDS | {"channels_read": INT}, **double_fields(CHANNELS)
        )
        self.table = Ledger(
            spark,
            path,
            schema,
            daily_partitioning(),
            _aggregate_partial_polls,
            DAILY_COMPACTION_BATCHES,
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        partial_polls = (
            label_registers(batch_df, self._catalog)
            .groupBy(*POLL_FIELDS)
            .agg(*spread(CHANNELS))
        )
        self.table.add(_with_channels_read(partial_polls), batch)
