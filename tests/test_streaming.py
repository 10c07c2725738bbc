"""Test stream recovery from write failures and intermediate results between micro-batches."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from meterlake.jobs.collector import quarantine_table
from meterlake.plans import all_queries
from meterlake.schema import (
    HEAT_PUMP_ENERGY,
    OUTDOOR,
    RETURN_SERIES,
    SUPPLY,
    SUPPLY_SERIES,
)
from meterlake.sources.tables import readings_table
from meterlake.streaming import flows, ingest, messages, panels, sequences
from meterlake.streaming.collector import StreamCollector
from meterlake.streaming.feeds import MicroBatch, Schedule, read_feed
from meterlake.streaming.replay import replay
from tests.building import (
    CATALOG,
    build_arrow_table,
    at,
    make_poll_frames,
    readings,
    table,
    collect_sorted_tuples,
)
from tests.failing import list_data_files, corrupt_files, stopped_at_write
from tests.watching import passes, steps_of_writes

START = "2025-01-31 12:00"

# The two excluded flows use Spark's built-in sink; all other streams use custom batch handlers.
BATCH_HANDLERS = sorted(
    {name for name in all_queries() if name.startswith("stream_")}
    - {"stream_electrical", "stream_temperatures"}
)


class FailingStreamConfig(Schedule):
    """Stream config that fails after writing a batch, before Spark commits it to the checkpoint."""

    def for_each_batch(self, stream, handler):
        def handle_then_fail(batch_df, batch):
            handler(batch_df, batch)
            raise RuntimeError("stopped by the test")

        return super().for_each_batch(stream, handle_then_fail)


def inject_replay_failure(patch, failure_hook):
    """Patch ``replay`` to call ``failure_hook(run, schedule)`` before its second batch."""

    def replay_with_failure(spark, data_dir, feeds, job, *options):
        start_counter = itertools.count()

        def start_with_failure(*streams, schedule):
            if next(start_counter) == 1:
                failure_hook(
                    lambda config: job(*streams, schedule=config).awaitTermination(),
                    schedule,
                )
            return job(*streams, schedule=schedule)

        replay(spark, data_dir, feeds, start_with_failure, *options)

    patch.setattr("meterlake.plans.streams.replay", replay_with_failure)
    patch.setattr("meterlake.streaming.replay.replay", replay_with_failure)


@pytest.fixture(scope="module")
def resumed_results(spark, folders):
    def fail_after_write(run, schedule):
        with pytest.raises(Exception, match="stopped by the test"):
            run(FailingStreamConfig(schedule.checkpoint, schedule.period_s))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        inject_replay_failure(patch, fail_after_write)
        patch.setattr("meterlake.streaming.live.FOLD_EVERY", 2)
        patch.setattr("meterlake.streaming.live.Ledger.writes", lambda *_: 10**6)
        return {
            n: pool.submit(all_queries()[n], spark, folders["rough"])
            for n in BATCH_HANDLERS
        }


def make_batch_runner(spark, live_table):
    """Build a function that applies a micro-batch to a live table and returns its contents."""
    batch_ids = itertools.count()

    def run_batch(rows):
        batch_id = next(batch_ids)
        live_table.absorb(
            table(spark, live_table.feed, rows).select(*live_table.columns),
            MicroBatch(batch_id, batch_id + 1),
        )
        return live_table.current()

    return run_batch


class Inbox:
    """Landing directory that serves as the streaming source for one input table."""

    def __init__(self, spark, base_dir, name):
        self._name = name
        self._folder = base_dir / name
        self._numbers = itertools.count()
        self._folder.mkdir()
        self.stream = read_feed(spark, str(self._folder), name)

    def add(self, rows):
        staging_path = self._folder / ".upload"
        pq.write_table(build_arrow_table(self._name, rows), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")
        return self.stream


@pytest.fixture
def once(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"), period_s=0)


def make_poll(seq, kwh, days=0):
    return make_poll_frames(seq, at(START, seq * 60 + days * 86400), kwh)


class CollectorHarness:
    """Collector harness with a wide table seeded with one row each for site 1 and a control site."""

    def __init__(self, spark, base_dir, **options):
        self._inboxes = [
            Inbox(spark, base_dir, name) for name in ("register_frames", "w1_dumps")
        ]
        self._schedule = Schedule(str(base_dir / "checkpoint"), period_s=0)
        self.wide = readings_table(spark, str(base_dir / "wide"))
        control_row = {"site_id": 2, "time": at(START), "delta_time": 61.5}
        self.wide.append(
            readings(spark, [{"time": at(START), HEAT_PUMP_ENERGY: 5}, control_row])
        )
        self.waiting = quarantine_table(spark, f"{base_dir}/waiting")
        sensors = table(spark, "sensors", [])
        self.job = StreamCollector(CATALOG, sensors, self.wide, self.waiting, **options)

    def deliver(self, rows):
        frames, dumps = self._inboxes
        self.job.follow(
            frames.add(rows), dumps.stream, self._schedule
        ).awaitTermination()

    def state(self):
        deltas = collect_sorted_tuples(
            self.wide.read().filter("site_id = 1"), "seq", "delta_total_energy_1"
        )
        return dict(deltas), [
            seq for (seq,) in collect_sorted_tuples(self.waiting.read(), "seq")
        ]


def test_collector_is_append_only_until_reconciliation_finds_changes(spark, tmp_path):
    harness = CollectorHarness(spark, tmp_path, settle_every=2)
    harness.deliver(make_poll(1, 10) + make_poll(2, 20)[:9] + make_poll(3, 40, 5))
    files = list_data_files(harness.wide.path, "utc_date=*")
    harness.deliver(make_poll(1, 10)[:1])
    assert harness.state() == ({0: None, 1: 5, 3: 30}, [2])
    assert list_data_files(harness.wide.path, "utc_date=*") == files

    files = list_data_files(tmp_path)
    harness.deliver(make_poll(2, 20)[9:])
    assert harness.state() == (
        {0: None, 1: 5, 2: 10, 3: 30},
        [2],
    ) and files < list_data_files(tmp_path)
    harness.deliver(make_poll(2, 25)[20:])
    assert harness.state() == ({0: None, 1: 5, 2: 15, 3: 15}, [])
    assert collect_sorted_tuples(
        harness.wide.read().filter("site_id = 2"), "delta_time"
    ) == [(61.5,)]


@pytest.mark.parametrize("write", [3, 4], ids=["rows", "index"])
def test_collector_writes_polls_exactly_once_after_mid_batch_failure(
    spark, tmp_path, write
):
    harness = CollectorHarness(spark, tmp_path)
    with stopped_at_write(write):
        harness.deliver(make_poll(1, 10) + make_poll(2, 20))
    harness.deliver(make_poll(3, 50))
    assert (
        harness.state() == ({0: None, 1: 5, 2: 10, 3: 30}, [])
        and harness.wide.read().count() == 5
    )


def test_interrupted_reconciliation_completes_on_retry(spark, tmp_path):
    harness = CollectorHarness(spark, tmp_path)
    harness.deliver(make_poll(-1, 1) + make_poll(2, 20)[:9])
    with stopped_at_write(table=harness.wide):
        harness.job.settle()
    harness.job.settle()
    assert (
        harness.state() == ({-1: None, 0: 4}, [2]) and harness.wide.read().count() == 3
    )


@pytest.mark.parametrize(
    "kind, added", [(panels.DailyExtremes, 1), (panels.DailyConsumption, 2)]
)
def test_late_row_appends_only_changes_and_duplicate_is_noop(
    spark, tmp_path, kind, added
):
    live_table = kind(spark, str(tmp_path))
    run_batch = make_batch_runner(spark, live_table)

    def make_reading(site, day, value):
        return {
            "site_id": site,
            "time": at(START, day * 86400),
            OUTDOOR: value,
            HEAT_PUMP_ENERGY: value,
        }

    run_batch(
        [
            make_reading(site, day, day)
            for site in range(20)
            for day in (-40, -3, -2, -1)
        ]
    )
    files = list_data_files(tmp_path)
    count = live_table.table.read(["2025-01-01"]).count()
    corrupt_files(list_data_files(tmp_path, "month=2024-*"))
    run_batch([make_reading(7, -3, -3)])
    assert list_data_files(tmp_path) == files
    run_batch([make_reading(7, -3, -2.5)])
    assert (
        files < list_data_files(tmp_path)
        and live_table.table.read(["2025-01-01"]).count() == count + added
    )


def test_out_of_order_poll_is_reported_once(spark, tmp_path):
    def send_out_of_order_polls(live_table):
        run_batch = make_batch_runner(spark, live_table)
        for seq in (1, 3, 2, 2, 1, 4):
            values = {"l1_energy_2": seq, SUPPLY: 95 if seq == 2 else 30}
            result_df = run_batch([{"seq": seq, "time": at(START, seq)} | values])
        return result_df

    deltas = collect_sorted_tuples(
        send_out_of_order_polls(sequences.Deltas(spark, f"{tmp_path}/a")),
        "seq",
        "late",
        "delta_l1_energy_2",
    )
    assert deltas == [(1, False, None), (2, True, None), (3, False, 2), (4, False, 1)]
    alerts = sequences.ThresholdAlerts(spark, f"{tmp_path}/b")
    assert send_out_of_order_polls(alerts).isEmpty()
    assert collect_sorted_tuples(alerts.overtaken.read(), "seq", "level", "value") == [
        (2, "red", 95)
    ]


def test_spread_pairs_latest_values_per_minute_across_batches(spark, tmp_path):
    names = {"S": SUPPLY_SERIES, "R": RETURN_SERIES}
    rules = table(
        spark, "route_rules", [{"topic": t, "measurement": names[t]} for t in "SSR"]
    )
    run_batch = make_batch_runner(
        spark, messages.SupplyReturnSpread(spark, str(tmp_path), rules)
    )

    def send_messages(*events):
        pairs = run_batch(
            [{"time": at(START, s), "topic": t, "payload": c} for s, t, c in events]
        )
        return collect_sorted_tuples(
            pairs, "supply_celsius", "return_celsius", "spread"
        )

    assert send_messages((59.999, "S", 35), (60, "R", 20)) == []
    assert send_messages(
        (0, "R", 30), (59.999, "S", 36), (1, "S", 99), (2, "R", None)
    ) == [(36, 30, 6)]


def test_out_of_order_timestamp_is_excluded_from_delta_calculation(spark, tmp_path):
    run_batch = make_batch_runner(spark, sequences.Deltas(spark, str(tmp_path)))
    times = (at(START, seconds) for seconds in (0, 60, 30, 60))
    polls = [
        {"seq": seq, "time": time, "l1_energy_2": seq} for seq, time in enumerate(times)
    ]
    *_, deltas = map(run_batch, (polls[:3], polls[2:], polls[:1]))
    assert collect_sorted_tuples(
        deltas, "seq", "late", "gap_s", "delta_l1_energy_2"
    ) == [
        (0, False, None, None),
        (1, False, 60, 1),
        (2, True, None, None),
        (3, False, 0, 2),
    ]


def test_alert_state_persists_across_batches_with_null_values(spark, tmp_path):
    run_batch = make_batch_runner(
        spark, sequences.ThresholdAlerts(spark, str(tmp_path))
    )
    polls = [
        {"seq": i, "time": at(START), SUPPLY: c}
        for i, c in enumerate([80, None, 90, 79.9])
    ]
    *_, alerts = map(run_batch, (polls[:1], polls[:2], polls[2:]))
    assert collect_sorted_tuples(alerts, "seq", "level") == [(0, "red"), (3, "green")]


def test_late_reading_updates_next_recorded_day_across_months(spark, tmp_path):
    run_batch = make_batch_runner(spark, panels.DailyConsumption(spark, str(tmp_path)))

    def send_readings(*points):
        daily_df = run_batch(
            [{"time": at(day), HEAT_PUMP_ENERGY: kwh} for day, kwh in points]
        )
        return [
            kwh
            for _, kwh in collect_sorted_tuples(
                daily_df.filter("loc = 'wp'"), "local_date", "kwh"
            )
        ]

    assert send_readings(("2024-11-05", 1), ("2024-11-06", 2), ("2025-03-05", 50)) == [
        None,
        1,
        48,
    ]
    assert send_readings(("2025-01-05", 20)) == [None, 1, 18, 30]


def test_trailing_window_advances_with_each_batch(spark, tmp_path, monkeypatch):
    live_table = panels.TrailingRange(spark, str(tmp_path))
    run_batch = make_batch_runner(spark, live_table)

    def send_readings(*minutes):
        df = run_batch(
            [{"seq": minute, "time": at(START, minute * 60)} for minute in minutes]
        )
        return [seq for (seq,) in collect_sorted_tuples(df, "seq")]

    assert send_readings(0, 89, 90) == [0, 89, 90]
    assert send_readings(450) == [90, 450]
    assert send_readings(10, 90) == [90, 90, 450]
    monkeypatch.setattr(live_table.table, "writes", lambda _: 60)
    live_table.table.fold()
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "seq") == [
        (90,),
        (90,),
        (450,),
    ]


def test_late_message_merges_uptime_sessions_across_midnight(spark, tmp_path):
    run_batch = make_batch_runner(spark, messages.SensorUptime(spark, str(tmp_path)))

    def send_messages(*seconds):
        sessions_df = run_batch(
            [{"time": at("2025-01-01", s), "topic": "", "payload": 1} for s in seconds]
        )
        return [
            count
            for _, count in collect_sorted_tuples(sessions_df, "first_time", "messages")
        ]

    assert send_messages(-100, 200, 350, 500.001) == [1, 2, 1]
    assert send_messages(50, 50) == [5, 1]


def test_each_series_is_read_from_its_own_partition(spark, tmp_path, once):
    names = ["Süd/OG", "Söd/OG", "x" * 400]
    output_path = str(tmp_path / "out")
    rules = table(
        spark, "route_rules", [{"topic": "A", "measurement": name} for name in names]
    )
    inbox = Inbox(spark, tmp_path, "sensor_messages")
    stream = inbox.add([{"time": at(START), "topic": "A", "payload": 1}])
    flows.stream_temperatures(stream, rules, output_path, once).awaitTermination()
    assert len(list((tmp_path / "out").glob("series=*"))) == 3
    for name in names:
        points = flows.read_series(
            spark, output_path, flows.TEMPERATURE_POINTS_SCHEMA, name
        )
        assert collect_sorted_tuples(points, "measurement") == [(name,)]


def test_periodic_query_ingests_new_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "readings")
    live_table = ingest.UploadedReadings(spark, str(tmp_path / "out"))
    first, second = ({"seq": seq, "time": at(START), OUTDOOR: 1} for seq in (1, 2))
    schedule = Schedule(str(tmp_path / "checkpoint"), period_s=1)
    query = live_table.follow(inbox.add([first, first]), schedule)
    try:
        query.processAllAvailable()
        inbox.add([first, second])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(spark.read.parquet(live_table.table.path), "seq") == [
        (1,),
        (2,),
    ]


def test_upload_is_shuffled_once(large, tmp_path):
    inbox = Inbox(large, tmp_path, "readings")
    live_table = ingest.UploadedReadings(large, str(tmp_path / "out"))
    schedule = Schedule(str(tmp_path / "checkpoint"), period_s=0)
    for seqs in ([2, 2, 3], [3, 1, 1, 2, 4]):
        stream = inbox.add(
            [{"seq": n, "time": at(START, n * 43_200), OUTDOOR: n} for n in seqs]
        )
        with steps_of_writes() as plan_nodes:
            live_table.follow(stream, schedule).awaitTermination()
        assert passes(plan_nodes, "Exchange", OUTDOOR) == 1
    assert collect_sorted_tuples(live_table.current(), "seq", OUTDOOR) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
