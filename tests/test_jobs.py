"""Tests for batch job idempotency, failure recovery and quarantine handling."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.analyses import dashboard as panels
from meterlake.jobs import archives, collector, compaction, dashboard, repair, series
from meterlake.schema import DELTAS, HEAT_PUMP_ENERGY, OUTDOOR, SUPPLY
from meterlake.sources.tables import load, readings_table
from tests.building import (
    CATALOG,
    at,
    make_dump_text,
    make_poll_frames,
    readings,
    table,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_table
from tests.failing import list_data_files, corrupt_files, stopped_at_write
from tests.watching import passes, get_plan_nodes, steps_of_writes

DEVICE = "28-0123456789ab"
START = "2025-01-01 23:58"


@pytest.fixture
def wide(spark, tmp_path):
    return readings_table(spark, str(tmp_path / "readings")).open()


@pytest.fixture
def quarantine(spark, tmp_path):
    return collector.quarantine_table(spark, str(tmp_path / "quarantine"))


def make_captures(*seqs, site=1):
    """Build frames and dumps for polls one minute apart, with counters equal to ``seq``."""
    times = {seq: at(START, seq * 60 + 0.5) for seq in seqs}
    dump = {"site_id": site, "device_id": DEVICE, "payload": make_dump_text(1500)}
    frames = [
        frame for seq in seqs for frame in make_poll_frames(seq, times[seq], seq, site)
    ]
    return frames, [dump | {"seq": seq, "time": times[seq]} for seq in seqs]


@pytest.fixture
def ingest(spark, wide, quarantine):
    sensors = table(spark, "sensors", [{"device_id": DEVICE, "measurement": OUTDOOR}])

    def run_ingest(frames, dumps):
        job = collector.Collector(CATALOG, sensors, wide, quarantine)
        job.ingest(
            table(spark, "register_frames", frames), table(spark, "w1_dumps", dumps)
        )

    return run_ingest


@pytest.mark.parametrize("stopped", ["wide", "quarantine"])
def test_rerun_completes_interrupted_ingest(request, ingest, wide, quarantine, stopped):
    frames, dumps = make_captures(2, 1, 3)
    with stopped_at_write(table=request.getfixturevalue(stopped)):
        ingest(frames[1:], dumps)
    ingest(frames[1:], dumps)
    expected = [(1, 1.5, None, None, None), (3, 1.5, 120, 2, 2)]
    assert collect_sorted_tuples(wide.read(), "seq", OUTDOOR, *DELTAS) == expected
    assert collect_sorted_tuples(quarantine.read(), "seq", "missing") == [
        (2, "frequency_1")
    ]


@pytest.mark.parametrize("step", [1, -1], ids=["frames first", "dumps first"])
def test_ingest_merges_polls_split_across_batches(
    spark, ingest, wide, quarantine, step
):
    frames, dumps = make_captures(5001, 1, 5000)
    for batch in [(frames[1:], []), ([], dumps)][::step]:
        ingest(*batch)
    stored = collect_sorted_tuples(
        spark.read.parquet(wide.path), "seq", OUTDOOR, "delta_total_energy_1"
    )
    assert stored == [(1, 1.5, None), (5000, 1.5, 4999)]
    assert collect_sorted_tuples(
        quarantine.read(), "seq", OUTDOOR, HEAT_PUMP_ENERGY
    ) == [(5001, 1.5, 5001)]


def test_duplicate_frame_leaves_both_tables_unchanged(tmp_path, ingest):
    frames, dumps = make_captures(2, 3)
    ingest(frames[1:], dumps)
    files = list_data_files(tmp_path, "*/utc_date=*")
    ingest(frames[-1:], [])
    assert list_data_files(tmp_path, "*/utc_date=*") == files and len(files) == 2


def test_ingest_reads_only_partitions_affected_by_late_polls(spark, ingest, wide):
    weekly_polls = [
        {"seq": -week, "time": at(START, -week * 7 * 86400)} for week in range(1, 53)
    ]
    inactive_site_poll = {"site_id": 2, "seq": -40, "time": at("2024-04-01")}
    wide.append(
        readings(
            spark,
            [
                r | {HEAT_PUMP_ENERGY: r["seq"]}
                for r in (*weekly_polls, inactive_site_poll)
            ],
        )
    )
    ingest([], [])
    corrupt_files(list_data_files(wide.path, "utc_date=2024-*"))
    ingest(make_captures(3)[0] + make_captures(5, site=2)[0], make_captures(3)[1])
    ingest(*make_captures(2))
    ingested_df = wide.read(["2025-01-02"])
    assert collect_sorted_tuples(ingested_df, "site_id", "seq", DELTAS[1]) == [
        (1, 2, 3),
        (1, 3, 4),
        (2, 5, 45),
    ]


@pytest.mark.parametrize(
    "name, make_table, job",
    [
        ("export_lines", archives.exports_table, archives.load_table_exports),
        ("log_lines", archives.logs_table, archives.load_daily_logs),
    ],
)
def test_archive_load_writes_each_line_exactly_once(
    spark, folders, tmp_path, name, make_table, job
):
    lines = load(spark, folders["rough"], name)
    valid = make_table(spark, str(tmp_path / "valid")).open()
    invalid = archives.invalid_lines_table(spark, str(tmp_path / "invalid"))
    with stopped_at_write(2):
        job(lines, valid, invalid)
    for _ in range(2):
        job(lines, valid, invalid)
    ids = collect_sorted_tuples(valid.read(), "line_id") + collect_sorted_tuples(
        invalid.read(), "line_id"
    )
    assert sorted(ids) == collect_sorted_tuples(lines, "line_id")


def test_export_merge_is_idempotent(spark, folders, tmp_path):
    inputs = [
        load(spark, folders["rough"], name) for name in ("readings", "export_lines")
    ]
    history = archives.history_table(spark, str(tmp_path / "history"))
    invalid = archives.invalid_lines_table(spark, str(tmp_path / "invalid"))
    archives.merge_exported_history(*inputs, history, invalid)
    first_run = history.read(), invalid.read()
    archives.merge_exported_history(*inputs, history, invalid)
    assert_same_table(history.read().toArrow(), first_run[0].toArrow())
    assert invalid.read().count() == first_run[1].count() > 0


@pytest.fixture
def unrepaired(spark, wide):
    rows = [
        {
            "time": at("2025-01-01", day * 86400),
            "delta_time": gap,
            "delta_total_energy_1": 1.0,
        }
        for day, gap in enumerate([None, 30, 29.9, -4])
    ]
    wide.append(readings(spark, rows))
    return wide


@pytest.fixture
def backup(spark, tmp_path):
    return repair.backup_table(spark, str(tmp_path / "backup"))


@pytest.mark.parametrize("write", [1, 2], ids=["backup", "table"])
def test_interrupted_repair_loses_no_data(unrepaired, backup, write):
    before = collect_sorted_tuples(unrepaired.read())
    with stopped_at_write(write):
        repair.repair_short_intervals(unrepaired, backup)
    assert (
        collect_sorted_tuples((unrepaired if write == 1 else backup).read()) == before
    )

    repair.repair_short_intervals(unrepaired, backup)
    repaired = collect_sorted_tuples(unrepaired.read())
    assert [row[:-3] for row in repaired] == [row[:-3] for row in before]
    assert [row[-3:-1] for row in repaired] == [
        (None, 1),
        (30, 1),
        (None, None),
        (None, None),
    ]

    repair.repair_short_intervals(unrepaired, backup)
    assert (
        collect_sorted_tuples(unrepaired.read())
        == collect_sorted_tuples(backup.read())
        == repaired
    )


def test_repair_aborts_if_timestamps_would_change(unrepaired, backup, monkeypatch):
    before = collect_sorted_tuples(unrepaired.read())
    time_override = {"time": F.current_timestamp()}
    monkeypatch.setattr(
        repair, "blank_short_intervals", lambda df, _: df.withColumns(time_override)
    )
    with pytest.raises(RuntimeError, match="would change"):
        repair.repair_short_intervals(unrepaired, backup)
    assert collect_sorted_tuples(unrepaired.read()) == before


def test_snapshot_of_missing_table_preserves_backup(
    spark, tmp_path, unrepaired, backup
):
    repair.snapshot_table(unrepaired, backup)
    with pytest.raises(FileNotFoundError):
        repair.snapshot_table(readings_table(spark, str(tmp_path / "typo")), backup)
    assert backup.read().count() == 4


def test_snapshot_does_not_overwrite_wide_table(spark, unrepaired):
    with pytest.raises(FileExistsError, match="other data"):
        repair.snapshot_table(
            unrepaired, repair.backup_table(spark, f"file:{unrepaired.path}")
        )


def test_delta_rebuild_is_idempotent(spark, folders, wide):
    original = load(spark, folders["rough"], "readings")
    wide.append(original)
    assert repair.rebuild_stored_deltas(wide).count() > 0
    assert repair.rebuild_stored_deltas(wide).count() == 0
    assert_same_table(
        wide.read().drop(*DELTAS).toArrow(), original.drop(*DELTAS).toArrow(), 0
    )


def test_delta_rebuild_updates_all_duplicates_in_one_shuffle(large, tmp_path):
    wide = readings_table(large, str(tmp_path)).open()
    wide.append(
        readings(large, [{"seq": n, "time": at(START, n * 90)} for n in (0, 1, 1, 2)])
    )
    with steps_of_writes() as plan_nodes:
        repair.rebuild_stored_deltas(wide)
    assert passes(plan_nodes, "Exchange", OUTDOOR) == 1
    assert collect_sorted_tuples(wide.read(), "seq", "delta_time") == [
        (0, None),
        (1, 90),
        (1, 90),
        (2, 90),
    ]


def test_points_are_deduplicated_and_partitioned_by_measurement(spark, tmp_path):
    points = series.points_table(spark, str(tmp_path))
    df = readings(
        spark, [{"time": at(START, i), OUTDOOR: i, SUPPLY: 30} for i in range(3)]
    )
    series.write_measurements(df.filter("seq < 2"), points, [OUTDOOR])
    for _ in range(2):
        series.write_measurements(df.union(df), points)
    outdoor = series.read_measurement(points, OUTDOOR)
    assert collect_sorted_tuples(outdoor, "seq", "value") == [(0, 0), (1, 1), (2, 2)]
    assert points.read().count() == 6 and all(
        OUTDOOR in file for file in outdoor.inputFiles()
    )


def test_points_are_written_and_listed_without_sorting(large, tmp_path):
    polls = [
        (2**63 - 1, -1e-6, 1),
        (-(2**63), 0, 2),
        (-5, 0, 3),
        (-5, 0, 3),
        (-6, 0, 4),
    ]
    df = readings(
        large, [{"seq": n, "time": at(START, s), OUTDOOR: c} for n, s, c in polls]
    )
    points = series.points_table(large, str(tmp_path))
    with steps_of_writes() as plan_nodes:
        series.write_measurements(df, points)
    series_df = series.list_series(points.read())
    assert passes(plan_nodes, "Exchange", OUTDOOR) == 1
    assert passes(plan_nodes + get_plan_nodes(series_df), "Sort", "value") == 0
    assert collect_sorted_tuples(series_df, "n", "last_value") == [(4, 3)]
    assert large.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("order", ["cf", "fcf"])
def test_feed_merge_is_order_independent(spark, tmp_path, order):
    samples = [(10, 7), (70, 9), (80, 3), (80, 4)]
    messages = [
        {"time": at(START, s), "topic": "AB8967452301", "payload": c}
        for s, c in samples
    ]
    sensors = table(spark, "sensors", [{"device_id": DEVICE, "measurement": OUTDOOR}])
    feeds = {
        "c": series.collector_temperatures(
            readings(spark, [{"time": at(START), OUTDOOR: 1}])
        ),
        "f": series.flow_temperatures(
            table(spark, "sensor_messages", messages), sensors
        ),
    }
    minute_table = series.minute_values_table(spark, str(tmp_path))
    for feed in order:
        series.merge_temperatures(feeds[feed], minute_table)
    assert collect_sorted_tuples(minute_table.read(), "origin", "value") == [
        ("collector", 1),
        ("flow", 4),
    ]


def test_feed_merge_shuffles_once_and_rewrites_only_changed_partitions(large, tmp_path):
    def make_feed(*polls):
        df = readings(large, [{"time": at(START, s), OUTDOOR: c} for s, c in polls])
        return series.collector_temperatures(df)

    minute_table = series.minute_values_table(large, str(tmp_path))
    series.merge_temperatures(make_feed((30, 1), (150, 2), (200, 3)), minute_table)
    first_day_files = list_data_files(tmp_path, "*01")
    with steps_of_writes() as plan_nodes:
        series.merge_temperatures(
            make_feed((10, 9), (30, 1), (30, 1), (160, 0), (160, 0)), minute_table
        )
    assert passes(plan_nodes, "Exchange", "value") == 1
    assert collect_sorted_tuples(minute_table.read(), "value") == [(0,), (1,), (3,)]
    assert list_data_files(tmp_path, "*01") == first_day_files != set()


@pytest.mark.parametrize("write", [1, 2])
def test_daily_stats_deduplicate_overlapping_batches(spark, tmp_path, write):
    times = (at("2025-01-30 06:00", half_day * 43_200) for half_day in range(6))
    polls = [
        {"time": time, OUTDOOR: i, HEAT_PUMP_ENERGY: i} for i, time in enumerate(times)
    ]
    df = readings(spark, polls)
    stats = series.DailyStats(spark, str(tmp_path))

    def collect_daily_stats():
        return collect_sorted_tuples(stats.days.read(), "outdoor_mean", "n", "kwh")

    stats.apply(df.filter("seq <= 2"))
    assert collect_daily_stats() == [(0.5, 2, 1), (2, 1, 0)]
    with stopped_at_write(write):
        stats.apply(df.filter("seq >= 2"))
    for batch_filter in ("seq >= 2", "seq <= 2"):
        stats.apply(df.filter(batch_filter))
        assert collect_daily_stats() == [(0.5, 2, 1), (2.5, 2, 1), (4.5, 2, 1)]


def test_dashboard_refresh_is_atomic(spark, tmp_path, wide, monkeypatch):
    target = str(tmp_path / "dashboard")
    now = at(START, 60)

    def collect_sites_by_panel():
        panel_dfs = dashboard.read_dashboard(spark, target).values()
        return [collect_sorted_tuples(panel, "site_id") for panel in panel_dfs]

    def add_site(site):
        wide.append(readings(spark, [{"site_id": site, "time": at(START)}]))

    add_site(1)
    snapshot_df = wide.read()
    add_site(2)
    dashboard.refresh_dashboard(snapshot_df, target, now)
    assert collect_sites_by_panel() == [[(1,)]] * 5

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up"):
        error_expr = F.raise_error("made-up failure").cast("int")
        patch.setattr(
            panels, "current_values", lambda df: df.withColumn("x", error_expr)
        )
        dashboard.refresh_dashboard(wide.read(), target, now)
    assert collect_sites_by_panel() == [[(1,)]] * 5

    dashboard.refresh_dashboard(wide.read(), target, now)
    assert collect_sites_by_panel() == [[(1,), (2,)]] * 5


def test_repeated_refreshes_and_backups_use_bounded_storage(
    tmp_path, unrepaired, backup
):
    sizes = []
    for _ in range(10):
        dashboard.refresh_dashboard(
            unrepaired.read(), str(tmp_path / "dashboard"), at(START)
        )
        repair.snapshot_table(unrepaired, backup)
        sizes.append(sum(file.stat().st_size for file in list_data_files(tmp_path)))
    assert sizes[-1] <= sizes[1]


def test_dashboard_refresh_rejects_existing_table_path(unrepaired):
    with pytest.raises(FileExistsError):
        dashboard.refresh_dashboard(unrepaired.read(), unrepaired.path, at(START))


@pytest.fixture
def scattered(spark, wide):
    """Build four partitions: compact (Jan 1), duplicate row (Jan 2), two files (Jan 3), both issues (Jan 4)."""
    for batch in ([(1, 1), (2, 2), (2, 2), (3, 3), (4, 4)], [(3, 5), (4, 4)]):
        wide.append(
            readings(
                spark, [{"seq": n, "time": at(f"2025-01-0{day}")} for day, n in batch]
            )
        )
    return wide


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction_rewrites_only_uncompacted_past_partitions(
    spark, scattered, stopped
):
    today = date(2025, 1, 4)
    untouched_files = list_data_files(scattered.path, "*0[14]")
    if stopped:
        with stopped_at_write():
            compaction.compact_wide_table(scattered, today)
    compacted_days = compaction.compact_wide_table(scattered, today)
    assert compacted_days == ([] if stopped else ["2025-01-02", "2025-01-03"])
    assert collect_sorted_tuples(spark.read.parquet(scattered.path), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (4,),
        (5,),
    ]
    files = list_data_files(scattered.path, "utc_date=*")
    assert untouched_files < files and len(files) == 5
    corrupt_files(files)
    assert compaction.compact_wide_table(scattered, today) == []


@pytest.mark.parametrize(
    "rows_per_task", [5000, 1000], ids=["whole day", "day in slices"]
)
def test_compaction_shuffles_rows_once(spark, wide, monkeypatch, rows_per_task):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", rows_per_task)
    df = readings(
        spark, [{"site_id": n % 50, "time": at(START), OUTDOOR: n} for n in range(2000)]
    )
    wide.append(df)
    wide.append(df)
    with steps_of_writes() as plan_nodes:
        compaction.compact_wide_table(wide, date(2025, 1, 2))
    assert passes(plan_nodes, "Exchange", OUTDOOR) == 1
    assert collect_sorted_tuples(wide.read(), OUTDOOR) == [(n,) for n in range(2000)]
    assert len(list_data_files(wide.path)) <= -(-4000 // rows_per_task)


def test_compaction_keeps_files_below_target_size(spark, wide):
    df = readings(spark, [{"time": at(START), OUTDOOR: n / 7} for n in range(20_000)])
    wide.append(df)
    wide.append(df)
    compaction.compact_wide_table(wide, date(2025, 1, 2), file_bytes=80_000)
    sizes = [file.stat().st_size for file in list_data_files(wide.path)]
    assert wide.read().count() == 20_000 and 1 < len(sizes) < 6 and max(sizes) < 100_000


def test_compaction_aborts_if_rows_would_be_lost(scattered, monkeypatch):
    files = list_data_files(scattered.path)
    dataframe_cls = type(scattered.read())
    monkeypatch.setattr(
        dataframe_cls, "distinct", lambda df: df.dropDuplicates(["time"])
    )
    with pytest.raises(RuntimeError, match="would lose"):
        compaction.compact_wide_table(scattered, date(2025, 1, 4))
    assert list_data_files(scattered.path) == files
