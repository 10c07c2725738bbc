"""Repair the wide table's delta columns, rewriting only the affected daily partitions."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses.quality import MIN_INTERVAL_S
from meterlake.operators.counters import delta_columns
from meterlake.operators.ordered import BY_TIME, with_previous
from meterlake.operators.reshape import distinct_polls
from meterlake.schema import (
    DELTAS,
    POLL_FIELDS,
    POLL_KEY,
    READINGS_SCHEMA,
    TOTAL_COUNTERS,
)
from meterlake.session import materialize
from meterlake.sources.store import Table

# Deployed collectors measure the interval before truncating the timestamp to whole seconds.
SECONDS_TOLERANCE = 1.0
KWH_TOLERANCE = 1e-6


def blank_short_intervals(
    readings: DataFrame, min_s: float = MIN_INTERVAL_S
) -> DataFrame:
    """Set all deltas to null where the stored interval is below ``min_s``."""
    too_short = F.col("delta_time") < min_s
    return readings.withColumns(
        {name: F.when(too_short, None).otherwise(F.col(name)) for name in DELTAS}
    )


def _count_and_checksum(readings: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of ``POLL_FIELDS``."""
    return readings.agg(
        F.count("*"), F.sum(F.xxhash64(*POLL_FIELDS).cast("decimal(38,0)"))
    ).first()


def backup_table(spark: SparkSession, path: str) -> Table:
    """Return the backup table. It is always overwritten in full, so it has no daily partitions."""
    return Table(spark, path, READINGS_SCHEMA)


def snapshot_table(table: Table, backup: Table) -> None:
    """Overwrite the backup with a full copy of the table."""
    df = table.open(create=False).read()
    backup.open().overwrite(df, clear=backup.parts() if df.isEmpty() else ())


def repair_short_intervals(
    table: Table, backup: Table, min_s: float = MIN_INTERVAL_S
) -> None:
    """Back up the table, then apply ``blank_short_intervals`` to it.

    The repair is committed only if the resulting row count and checksum match the backup's.
    """
    snapshot_table(table, backup)
    backup_df = backup.read()
    partitions = table.parts_of(backup_df.filter(F.col("delta_time") < min_s))

    def validate_against_backup(repaired: DataFrame) -> None:
        unaffected = table.read(set(table.parts()) - set(partitions))
        if _count_and_checksum(repaired.union(unaffected)) != _count_and_checksum(
            backup_df
        ):
            raise RuntimeError(
                "the repair would change rows or times; the table is left as it was"
            )

    if partitions:
        repaired = blank_short_intervals(table.read(partitions), min_s)
        table.replace(repaired, check=validate_against_backup, clustered=True)


def find_delta_mismatches(
    readings: DataFrame, min_s: float = MIN_INTERVAL_S
) -> DataFrame:
    """Recompute the deltas and return them for each poll whose stored deltas do not match."""
    deltas = delta_columns("previous", TOTAL_COUNTERS)
    deltas["delta_time"] = deltas["gap_s"].cast("double")
    expected = {name: F.when(deltas["gap_s"] >= min_s, deltas[name]) for name in DELTAS}

    def is_mismatch(name: str) -> Column:
        error = F.abs(F.col(name) - expected[name])
        out_of_tolerance = (
            error >= SECONDS_TOLERANCE
            if name == "delta_time"
            else error > KWH_TOLERANCE
        )
        return F.coalesce(
            out_of_tolerance, F.col(name).isNull() != expected[name].isNull()
        )

    # Duplicates fall in the same chunk, so deduplication and the window share one shuffle.
    chunks = BY_TIME.cut(readings).repartition(*BY_TIME.chunk_keys)
    return (
        with_previous(
            distinct_polls(chunks, BY_TIME.chunk, *TOTAL_COUNTERS, *DELTAS),
            TOTAL_COUNTERS,
        )
        .filter(F.greatest(*map(is_mismatch, DELTAS)))
        .select(*POLL_FIELDS, *(value.alias(name) for name, value in expected.items()))
    )


def rebuild_stored_deltas(table: Table, min_s: float = MIN_INTERVAL_S) -> DataFrame:
    """Apply and return the corrections from ``find_delta_mismatches``, updating duplicates too."""
    corrections = materialize(
        find_delta_mismatches(table.open(create=False).read(), min_s)
    )
    if partitions := table.parts_of(corrections):
        expected = corrections.select(*POLL_FIELDS, F.struct(*DELTAS).alias("_right"))
        deltas = F.coalesce("_right", F.struct(*DELTAS))
        joined = table.annotate(table.read(partitions), expected, POLL_KEY, "_right")
        corrected = joined.withColumns({name: deltas[name] for name in DELTAS}).drop(
            "_right"
        )
        table.replace(corrected, clustered=True)
    return corrections
