from contextlib import ExitStack
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterlake.schema import (
    OUTDOOR,
    POLL_FIELDS,
    POLL_KEY,
    READINGS_SCHEMA,
    build_schema,
)
from meterlake.session import (
    CONCURRENT_WRITER_CONF,
    configured,
    materialize,
    new_workspace_path,
)
from meterlake.sources.store import Table, daily_partitioning
from meterlake.sources.tables import Scope, append_readings, readings_table, scan
from tests.building import at, readings, collect_sorted_tuples
from tests.failing import list_data_files, corrupt_files, stopped_at_write


@pytest.fixture
def table(spark, tmp_path):
    return readings_table(spark, str(tmp_path / "a table"))


def days(spark, *day_numbers, value=0.0):
    rows = [
        {"seq": day, "time": at(f"2025-01-{day:02}"), OUTDOOR: value}
        for day in day_numbers
    ]
    return readings(spark, rows)


def content(table):
    """Return the table's rows, asserting that a plain Parquet read gives the same result."""
    rows = collect_sorted_tuples(table.read(), "seq", OUTDOOR)
    assert (
        collect_sorted_tuples(table.spark.read.parquet(table.path), "seq", OUTDOOR)
        == rows
    )
    return rows


def test_new_table_is_empty_with_expected_schema(table):
    with pytest.raises(FileNotFoundError):
        table.open(create=False)
    df = table.open().open(create=False).read()
    assert df.columns == READINGS_SCHEMA.names and df.isEmpty()


def test_upsert_rewrites_only_changed_partitions(spark, table):
    table.append(days(spark, 1, 2))
    first_day_files = list_data_files(table.path, "*01")
    table.upsert(days(spark, 1).union(days(spark, 2, 3, value=9.0)), POLL_KEY)
    assert content(table) == [(1, 0), (2, 9), (3, 9)]
    assert (
        list_data_files(table.path, "*01") == first_day_files
        and len(list_data_files(table.path)) == 3
    )


def test_insert_new_preserves_existing_rows(spark, table):
    table.insert_new(days(spark, 1), POLL_KEY)
    table.insert_new(days(spark, 1, 2, value=9.0), POLL_KEY)
    assert content(table) == [(1, 0), (2, 9)]


def test_time_range_filter_prunes_partitions(spark, table):
    table.append(days(spark, 1, 2, 3, 4))
    corrupt_files(list_data_files(table.path, "*0[14]"))
    scan_filter = Scope(1, at("2025-01-02"), at("2025-01-03 05:00"))
    assert collect_sorted_tuples(
        scan(spark, table.path, READINGS_SCHEMA, scope=scan_filter), "seq"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("when", ["before", "midway", "after"])
def test_open_recovers_interrupted_rewrite_exactly_once(spark, table, when):
    table.append(days(spark, 1, 2, 3))
    updated_df = table.read().filter("seq > 1").withColumn(OUTDOOR, F.lit(9.0))
    with stopped_at_write(when=when):
        table.replace(updated_df, clear=table.parts())
    with pytest.raises(RuntimeError, match="unfinished"):
        table.append(days(spark, 3))
    table.open().append(days(spark, 3))
    assert content(table.open()) == [(2, 9), (3, 0), (3, 9)]


def test_staging_failure_leaves_table_unchanged(spark, table):
    table.append(days(spark, 1))
    files = list_data_files(table.path)
    with pytest.raises(Exception, match="seq must not be null"):
        table.replace(table.read().withColumn("seq", F.lit(None)))
    assert content(table.open()) == [(1, 0)] and list_data_files(table.path) == files


def test_append_rejects_existing_non_table_directory(spark, table):
    days(spark, 1).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        append_readings(days(spark, 2), table)
    assert collect_sorted_tuples(scan(spark, table.path, READINGS_SCHEMA), "seq") == [
        (1,)
    ]


def test_schema_evolution_allows_adding_but_not_dropping_columns(spark, table):
    narrow_table = Table(
        spark, table.path, build_schema(POLL_FIELDS), daily_partitioning()
    )
    narrow_table.open().append(days(spark, 1).select(*POLL_FIELDS))
    table.open().append(days(spark, 2))
    assert collect_sorted_tuples(table.read(), "seq", OUTDOOR) == [(1, None), (2, 0)]
    with pytest.raises(ValueError, match="different kind"):
        narrow_table.open()


def test_time_defaults_to_now(spark, table):
    append_readings(days(spark, 1).select("seq", "site_id"), table)
    ((time,),) = collect_sorted_tuples(table.read(), "time")
    assert (
        abs(time - datetime.now(UTC)) < timedelta(minutes=5) and time.microsecond == 0
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_failed_task_attempts_leave_no_partial_output(spark, table, clustered):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    df = days(spark, 1, 2, 3, 4)
    table.append(df.mapInArrow(fail_on_first_attempt, df.schema), clustered=clustered)
    assert content(table) == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_workspace_path(spark, "x").startswith(checkpoint_dir)
    assert new_workspace_path(spark, "x") != new_workspace_path(spark, "x")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3).withColumn("noise", F.rand()))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - before
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_workspace_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_config_is_restored_after_last_overlapping_write(spark):
    session = spark.newSession()
    other_session = spark.newSession()
    [(key, value)] = CONCURRENT_WRITER_CONF.items()
    with configured(
        other_session, CONCURRENT_WRITER_CONF
    ), ExitStack() as first_override:
        first_override.enter_context(configured(session, CONCURRENT_WRITER_CONF))
        with configured(session, CONCURRENT_WRITER_CONF):
            first_override.close()
            assert session.conf.get(key) == value
        assert (session.conf.get(key), other_session.conf.get(key)) == ("0", value)
