"""Nightly small-file compaction of the wide table's completed daily partitions."""

import hashlib
import json
import math
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.operators.ordered import BY_SEQ
from meterlake.sources.files import SharedPath
from meterlake.sources.store import ROWS_PER_TASK, Table

TARGET_FILE_BYTES = 128 << 20


def _hash_file_listing(table: Table, day: str) -> str:
    return hashlib.sha256(" ".join(table.files(day)).encode()).hexdigest()[:16]


def _collect_day_stats(table: Table, rows: DataFrame) -> dict[str, Row]:
    """Collect each day's row count (``rows``) and distinct row count and checksum (``distinct``)."""
    hash_counts = rows.groupBy(
        table.part.alias("day"), F.xxhash64(*rows.columns).alias("hash")
    ).count()
    distinct_stats = F.struct(F.count("*"), F.bit_xor("hash")).alias("distinct")
    day_stats = hash_counts.groupBy("day").agg(
        F.sum("count").alias("rows"), distinct_stats
    )
    return {row.day: row for row in day_stats.collect()}


def _deduplicate_rows(table: Table, row_counts: dict[str, int]) -> DataFrame:
    """Deduplicate and cluster the daily partitions in ``row_counts`` in a single shuffle.

    Each day goes to one task, and so becomes one file, unless it exceeds ``ROWS_PER_TASK``.
    """
    slice_counts = {
        day: math.ceil(n / ROWS_PER_TASK)
        for day, n in row_counts.items()
        if n > ROWS_PER_TASK
    }
    slice_count_map = F.create_map(*map(F.lit, chain(*slice_counts.items()))).cast(
        "map<string, int>"
    )
    num_slices = F.coalesce(F.try_element_at(slice_count_map, table.part), F.lit(1))
    chunk_hash = F.hash("site_id", F.expr(BY_SEQ.chunk_sql))
    rows = table.read(row_counts).withColumn("_slice", F.pmod(chunk_hash, num_slices))
    # Size range partitions at half a task so that two full slices do not share a partition.
    return (
        table.gather(rows, ["_slice"], 2 * sum(row_counts.values()))
        .distinct()
        .drop("_slice")
    )


def compact_wide_table(
    table: Table, today: date, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact and deduplicate the daily partitions before ``today``; return the rewritten days.

    Output files are capped at roughly ``file_bytes``. The table's ``_compacted`` manifest stores
    a hash of each compacted partition's file listing, so it is skipped until its files change.
    """
    manifest_path = (
        SharedPath(table.spark, table.open(create=False).path) / "_compacted"
    )
    manifest = json.loads(manifest_path.read_bytes() or "{}")
    listing_hashes = {
        day: _hash_file_listing(table, day)
        for day in table.parts()
        if day < today.isoformat()
    }
    changed_days = [
        day for day, digest in listing_hashes.items() if manifest.get(day) != digest
    ]
    source_stats = _collect_day_stats(table, table.read(changed_days))
    sizes = {day: table.folder(day).size() for day in source_stats}
    days = sorted(
        day
        for day, stats in source_stats.items()
        if stats.rows > stats.distinct[0]
        or len(table.files(day)) > sizes[day] // file_bytes + 1
    )

    def validate_staged(staged: DataFrame) -> None:
        staged_stats = {
            day: stats.distinct
            for day, stats in _collect_day_stats(table, staged).items()
        }
        if staged_stats != {day: source_stats[day].distinct for day in days}:
            raise RuntimeError(
                "compacting would lose rows; the table is left as it was"
            )
        if any(_hash_file_listing(table, day) != listing_hashes[day] for day in days):
            raise RuntimeError(
                "rows arrived while compacting; the table is left as it was"
            )

    if days:
        avg_row_bytes = sum(sizes[day] for day in days) / sum(
            source_stats[day].rows for day in days
        )
        rows_per_file = max(1, int(file_bytes / avg_row_bytes))
        deduplicated = _deduplicate_rows(
            table, {day: source_stats[day].rows for day in days}
        )
        table.replace(
            deduplicated,
            check=validate_staged,
            clustered=True,
            rows_per_file=rows_per_file,
        )
    manifest_path.write_bytes(
        json.dumps(
            listing_hashes | {day: _hash_file_listing(table, day) for day in days}
        ).encode()
    )
    return days


def describe_days(table: Table, today: date) -> DataFrame:
    """Return row, distinct poll and non-null value counts and the time range per site and UTC date."""
    value_columns = table.schema.names[table.schema.names.index("time") + 1 :]
    non_null_count = F.expr(
        " + ".join(f"int({name} is not null)" for name in value_columns)
    )
    day = table.part.cast("date").alias("utc_date")
    rows = table.read().select(
        "site_id", day, "seq", "time", non_null_count.alias("filled")
    )
    return rows.groupBy("site_id", "utc_date").agg(
        (F.col("utc_date") < F.lit(today.isoformat()).cast("date")).alias("compacted"),
        F.count("*").alias("n"),
        F.count_distinct("seq").alias("polls"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("filled").alias("n_values"),
    )
