"""Ingestion of captured meter responses and thermometer payloads into the wide table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses.captures import label_registers, label_sensors
from meterlake.functions.clock import floor_time
from meterlake.functions.values import null_columns
from meterlake.operators.counters import with_deltas
from meterlake.operators.joins import asof_join, lookup_join
from meterlake.operators.ordered import BY_TIME, with_previous
from meterlake.operators.reshape import max_aggregates, select_series, spread
from meterlake.schema import (
    CHANNELS,
    POLL_FIELDS,
    POLL_KEY,
    STRING,
    TEMPERATURES,
    TOTAL_COUNTERS,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.catalog import Catalog
from meterlake.sources.history import MAY_CONTAIN, History
from meterlake.sources.store import Table, daily_partitioning

MEASURED = (*CHANNELS, *TEMPERATURES)
STORED_DECIMALS = 12

QUARANTINED_POLLS = build_schema(
    POLL_FIELDS | {"missing": STRING}, **double_fields(MEASURED)
)


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of incomplete polls, with their partial values and missing column names."""
    return Table(spark, path, QUARANTINED_POLLS, daily_partitioning())


def label_captures(
    frames: DataFrame, dumps: DataFrame, catalog: Catalog, sensors: DataFrame
) -> DataFrame:
    """Union meter and sensor captures as ``measurement``/``value`` rows. Supports streaming."""
    return label_registers(frames, catalog).unionByName(label_sensors(dumps, sensors))


def pivot_readings(
    readings: DataFrame, measurements: Sequence[str] = MEASURED
) -> DataFrame:
    """Pivot to one wide row per poll, taking the earliest time and each measurement's maximum."""
    return readings.groupBy(*POLL_KEY).agg(
        F.min("time").alias("time"), *spread(measurements)
    )


def quantize_readings(polls: DataFrame) -> DataFrame:
    """Truncate timestamps to seconds and round values to the precision of the wide table."""
    rounded = {name: F.expr(f"bround({name}, {STORED_DECIMALS})") for name in MEASURED}
    return polls.withColumns({"time": floor_time("time"), **rounded})


def with_missing(polls: DataFrame, catalog: Catalog, sensors: DataFrame) -> DataFrame:
    """Add ``missing``, listing the channels and registered sensors that are null (empty if none)."""
    site_sensors = sensors.groupBy("site_id").agg(
        F.collect_set("measurement").alias("_listed")
    )
    missing_sensors = F.array_intersect(
        F.coalesce("_listed", F.array()), null_columns(TEMPERATURES)
    )
    missing = F.sort_array(F.concat(null_columns(catalog.channels), missing_sensors))
    joined = lookup_join(polls, site_sensors, ["site_id"], "left", salt_by="seq")
    return joined.withColumn("missing", F.array_join(missing, ",")).drop("_listed")


def is_complete() -> Column:
    """Check whether a poll is complete. Any failed read excludes it from the wide table."""
    return F.col("missing") == ""


def captured_polls(
    frames: DataFrame, dumps: DataFrame, catalog: Catalog, sensors: DataFrame
) -> DataFrame:
    """Return one wide row per captured poll, including the ``missing`` column."""
    readings = label_captures(frames, dumps, catalog, sensors)
    return quantize_readings(with_missing(pivot_readings(readings), catalog, sensors))


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Filter captured or quarantined polls to incomplete ones and list their failed reads."""
    missing_count = F.size(F.split("missing", ",")).alias("missing_count")
    return polls.filter(~is_complete()).select(*POLL_FIELDS, missing_count, "missing")


def attach_previous(captures: DataFrame, history: History) -> DataFrame:
    """As-of join each captured poll to the latest preceding stored row, excluding self-matches."""
    poll_time = floor_time(F.min("time")).alias("time")
    polls = materialize(captures.groupBy(*POLL_KEY).agg(poll_time))
    nearby_rows = materialize(history.near(polls).distinct())
    stored = with_previous(nearby_rows, TOTAL_COUNTERS).drop(BY_TIME.chunk)
    nearest = F.col("nearest")
    is_self_match = nearest["seq"] == F.col("seq")
    source_columns = dict(
        zip(("seq", "time", "energy_1", "energy_2"), ("seq", "time", *TOTAL_COUNTERS))
    )
    previous_columns = {
        f"previous_{name}": F.when(
            is_self_match, nearest["previous"][source]
        ).otherwise(nearest[source])
        for name, source in source_columns.items()
    }
    return (
        asof_join(polls, stored, "nearest")
        .withColumns(previous_columns)
        .drop("nearest")
    )


def with_stored_deltas(polls: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the three delta columns, relative to the previous row across ``polls`` and ``stored``."""
    context = select_series(stored, *TOTAL_COUNTERS).withColumn(
        "_is_context", F.lit(True)
    )
    combined = polls.unionByName(context, allowMissingColumns=True)
    return (
        with_deltas(combined, TOTAL_COUNTERS)
        .filter(F.col("_is_context").isNull())
        .select(
            *polls.columns,
            F.col("gap_s").cast("double").alias("delta_time"),
            *(f"delta_{name}" for name in TOTAL_COUNTERS),
        )
    )


def merge_partial_polls(partial_polls: DataFrame) -> DataFrame:
    """Aggregate to one row per poll, taking the earliest time and the maximum of other columns."""
    value_columns = [name for name in partial_polls.columns if name not in POLL_FIELDS]
    return partial_polls.groupBy(*POLL_KEY).agg(
        F.min("time").alias("time"), *max_aggregates(value_columns)
    )


def merge_with_earlier_polls(polls: DataFrame, earlier_polls: DataFrame) -> DataFrame:
    """Merge polls with their partial rows in ``earlier_polls``, flagging matches as ``resumed``."""
    matched = earlier_polls.join(polls, list(POLL_KEY), "left_semi").select(
        *POLL_FIELDS, *MEASURED
    )
    combined = polls.unionByName(
        matched.withColumn("resumed", F.lit(True)), allowMissingColumns=True
    )
    return materialize(merge_partial_polls(combined))


class ClassifiedPolls(NamedTuple):
    """Polls with ``missing`` and ``stored``, plus nearby stored rows and quarantine partitions."""

    polls: DataFrame
    near: DataFrame
    quarantine_days: list[str]


class Collector:
    """Writes deduplicated complete polls to ``table`` and incomplete polls to ``quarantine``.

    ``archive`` is older history stored separately, also used for deduplication and as the
    baseline for deltas. Both tables are indexed in their ``_spans`` subdirectory.
    """

    def __init__(
        self,
        catalog: Catalog,
        sensors: DataFrame,
        table: Table,
        quarantine: Table,
        archive: History | None = None,
    ):
        self._catalog = catalog
        self._sensors = sensors
        self._archive = archive
        self.table, self.quarantine = table, quarantine
        self._stored, self._waiting = (
            History(table.spark, target.path, f"{target.path}/_spans")
            for target in (table, quarantine)
        )

    def ingest(self, frames: DataFrame, dumps: DataFrame) -> None:
        """Ingest one batch of captures.

        A poll's captures may span any number of batches; the batch that completes the poll
        releases it from quarantine. Stored rows are never updated, so run
        ``rebuild_stored_deltas`` after late-arriving polls to correct the rows that follow them.
        """
        self._open()
        readings = label_captures(frames, dumps, self._catalog, self._sensors)
        classified = self._triage(
            materialize(quantize_readings(pivot_readings(readings)))
        )
        self._store(classified)
        self._update_quarantine(classified)

    def _open(self) -> None:
        self.table.open()
        self.quarantine.open()
        for history in filter(None, (self._stored, self._waiting, self._archive)):
            history.refresh()

    def _triage(self, polls: DataFrame) -> ClassifiedPolls:
        if quarantine_days := self._waiting.reach(polls, MAY_CONTAIN).days:
            polls = merge_with_earlier_polls(
                polls, self.quarantine.read(quarantine_days)
            )
        nearby_rows = self._stored.near(polls)
        if self._archive:
            nearby_rows = nearby_rows.unionByName(self._archive.near(polls))
        nearby_rows = materialize(nearby_rows.distinct())
        stored_keys = nearby_rows.select(*POLL_KEY, F.lit(True).alias("stored"))
        validated = with_missing(polls, self._catalog, self._sensors)
        flagged = validated.join(stored_keys, list(POLL_KEY), "left").fillna(
            False, "stored"
        )
        return ClassifiedPolls(materialize(flagged), nearby_rows, quarantine_days)

    def _store(self, classified: ClassifiedPolls) -> None:
        new_polls = classified.polls.filter(is_complete() & ~F.col("stored")).select(
            *POLL_FIELDS, *MEASURED
        )
        self.table.append(with_stored_deltas(new_polls, classified.near))

    def _update_quarantine(self, classified: ClassifiedPolls) -> None:
        incomplete = classified.polls.filter(~is_complete() & ~F.col("stored"))
        incomplete = incomplete.select(QUARANTINED_POLLS.names)
        if not classified.quarantine_days:
            return self.quarantine.append(incomplete)
        join_keys = list(POLL_KEY)
        quarantine = self.quarantine
        resumed = quarantine.read(classified.quarantine_days).join(
            classified.polls, join_keys, "left_semi"
        )
        if affected_days := quarantine.parts_of(resumed.unionByName(incomplete)):
            unchanged = quarantine.read(affected_days).join(
                classified.polls, join_keys, "left_anti"
            )
            quarantine.replace(unchanged.unionByName(incomplete), clear=affected_days)
