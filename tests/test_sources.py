import json
import uuid
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from meterlake.jobs import archives
from meterlake.schema import (
    ADDED_VALUES,
    BOILER_ROOM,
    INPUT_SCHEMAS,
    READINGS_SCHEMA,
    SUPPLY,
)
from meterlake.sources import logs, payloads
from meterlake.sources.database import SETTING_PREFIX, Database
from meterlake.sources.exports import parse_export_lines
from meterlake.sources.site_files import scan_device_tree, scan_log_files
from meterlake.sources.tables import Scope, load, scan, scan_readings
from tests.building import (
    CATALOG,
    at,
    make_dump_text,
    make_poll_frames,
    readings,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_table

DEVICE = "28-0123456789ab"


@pytest.mark.parametrize("layouts", [["old"], ["new"], ["old", "new"], ["new", "old"]])
def test_scan_readings_handles_mixed_schema_versions(spark, tmp_path, layouts):
    row = {"time": at("2025-01-01"), SUPPLY: 30.0, BOILER_ROOM: 17.0}
    for seq, layout in enumerate(layouts):
        missing_columns = ADDED_VALUES if layout == "old" else ()
        df = readings(spark, [row | {"seq": seq}]).drop(*missing_columns)
        df.write.mode("append").parquet(str(tmp_path))
    result_df = scan_readings(spark, str(tmp_path), ["seq", SUPPLY, BOILER_ROOM])
    assert collect_sorted_tuples(result_df) == [
        (i, 30, 17 if x == "new" else None) for i, x in enumerate(layouts)
    ]


def test_scan_readings_rejects_unknown_column(spark, tmp_path):
    with pytest.raises(ValueError, match="no column"):
        scan_readings(spark, str(tmp_path), ["time", "humidity"])


def test_scan_reads_register_frames_from_json(spark, tmp_path):
    frame = {"site_id": 1, "seq": 2, "meter": 1, "address": 20, "words": [16968, 0]}
    (tmp_path / "a.json").write_text(
        json.dumps(frame | {"time": "2025-03-09T02:30:00.000001"})
    )
    frames = scan(spark, str(tmp_path), INPUT_SCHEMAS["register_frames"], "json")
    assert collect_dicts(frames) == [frame | {"time": at("2025-03-09 02:30:00.000001")}]


def test_device_files_are_discovered_recursively(spark, tmp_path):
    root = tmp_path / "2025" / "copied trees"
    files = {
        f"7/{DEVICE}/w1_slave": make_dump_text(1500),
        f"7/{DEVICE}/name": DEVICE,
        f"-8/devices/1/w1_bus_master1/{DEVICE}/w1_slave": "made-up damage é\r\n",
        f"spare/{DEVICE}/w1_slave": make_dump_text(-62),
    }
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    assert collect_sorted_tuples(scan_device_tree(spark, f"{root}/")) == [
        (None, DEVICE, make_dump_text(-62), -0.062),
        (-8, DEVICE, "made-up damage é\r\n", None),
        (7, DEVICE, make_dump_text(1500), 1.5),
    ]


def test_log_line_ids_are_stable_after_append(spark, tmp_path):
    log = tmp_path / "7" / "home" / "2025-01-15.txt"
    log.parent.mkdir(parents=True)
    log.with_name("notes.txt").write_text("not a log\n")
    log.write_text("a\na\n")
    before = set(collect_sorted_tuples(scan_log_files(spark, str(tmp_path))))
    log.write_text("a\na\n\nb")
    after = set(collect_sorted_tuples(scan_log_files(spark, str(tmp_path))))
    assert len(before) == 2 and before < after
    assert sorted(row[1:] for row in after - before) == [
        (7, log.name, ""),
        (7, log.name, "b"),
    ]


def test_write_daily_logs_appends_plain_text(spark, tmp_path):
    def make_dumps(*texts):
        row = {"time": at("2025-01-14 23:05:09.9"), "device_id": DEVICE}
        return table(spark, "w1_dumps", [row | {"payload": text} for text in texts])

    logs.write_daily_logs(make_dumps(make_dump_text(-1187), None), str(tmp_path))
    logs.write_daily_logs(make_dumps(make_dump_text(-4)), str(tmp_path))
    logs.write_daily_logs(make_dumps(make_dump_text(62)), str(tmp_path), "UTC")
    files = (tmp_path / "site_id=1" / "local_date=2025-01-15").glob("*.txt")
    prefix = f"2025-01-15--00-05-09  {DEVICE}  "
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    assert lines == [prefix, f"{prefix}-1.18", f"{prefix}0.00"]

    logs_df = logs.scan_daily_logs(spark, str(tmp_path))
    parsed_df = logs.parse_log_lines(
        logs_df.filter("local_date = '2025-01-14'").select("line"), "UTC"
    )
    assert collect_sorted_tuples(parsed_df, "time", "celsius") == [
        (at("2025-01-14 23:05:09"), Decimal("0.06"))
    ]


def test_daily_logs_round_trip_with_unique_line_ids(spark, tmp_path):
    row = {"site_id": 7, "device_id": DEVICE, "payload": make_dump_text(1500)}
    dumps = table(
        spark, "w1_dumps", [row | {"time": at(f"2025-01-0{day}")} for day in (1, 1, 2)]
    )
    for _ in range(2):
        logs.write_daily_logs(dumps, f"{tmp_path}/logs")
    lines = scan_log_files(spark, f"{tmp_path}/logs")
    assert len(set(collect_sorted_tuples(lines, "line_id"))) == 6
    assert set(
        collect_sorted_tuples(
            logs.parse_log_lines(lines), "site_id", "file_name", "time", "reason"
        )
    ) == {(7, f"2025-01-0{day}.txt", at(f"2025-01-0{day}"), None) for day in (1, 2)}


def test_export_load_numbers_lines_across_splits_and_is_idempotent(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        "time,x",
        "",
        *(f"2025-01-01 00:00:00{f',{line_no}' * 33}" for line_no in range(3, 60)),
    ]
    export = tmp_path / "copied" / "7" / "export.csv"
    export.parent.mkdir(parents=True)
    export.write_bytes("\r\n".join(lines).encode())
    wide_table = archives.exports_table(session, f"{tmp_path}/wide")
    invalid_table = archives.invalid_lines_table(session, f"{tmp_path}/invalid")
    expected = [(7, 1, 2, False, None), (7, 2, 1, False, None)]
    expected += [(7, line_no, 34, True, line_no) for line_no in range(3, 60)]
    for source in (tmp_path / "copied", export):
        result_df = archives.load_export_files(str(source), wide_table, invalid_table)
        assert (
            collect_sorted_tuples(
                result_df, "site_id", "line_no", "fields", "loaded", SUPPLY
            )
            == expected
        )
    assert collect_sorted_tuples(
        invalid_table.read(), "file_name", "line_no", "reason"
    ) == [
        ("export.csv", 1, "header"),
        ("export.csv", 2, "empty"),
    ]


def test_invalid_log_lines_have_rejection_reason(spark):
    # The malformed lines are synthetic.
    timestamp = "2025-01-15--00-05-09"
    reasons = {
        f"{timestamp}  {DEVICE}  -.06\r": None,
        "": "empty",
        f"{timestamp}  {DEVICE}": "field_count",
        f"2025-03-30--02-30-00  {DEVICE}  0": "bad_time",
        f"{timestamp}  28-01  0": "bad_device",
        f"{timestamp}  {DEVICE}  ": "no_value",
        f"{timestamp}  {DEVICE}  1,50": "bad_value",
    }
    lines = table(spark, "log_lines", [{"line": line} for line in reasons])
    assert (
        dict(collect_sorted_tuples(logs.parse_log_lines(lines), "line", "reason"))
        == reasons
    )


def test_invalid_export_lines_have_rejection_reason(spark):
    # The malformed lines are synthetic.
    reasons = {
        "2025-01-01 00:00:00" + r",\N" * 33: None,
        "": "empty",
        "time,aussentemperatur": "header",
        "2025-01-01 00:00:00,1": "field_count",
        "0000-00-00 00:00:00" + ",1" * 39: "bad_time",
        "2025-01-01 00:00:00" + ",1e999" * 39: "bad_number",
    }
    lines = table(spark, "export_lines", [{"line": line} for line in reasons])
    assert (
        dict(collect_sorted_tuples(parse_export_lines(lines), "line", "reason"))
        == reasons
    )


def test_messages_are_written_as_json_lines(spark, tmp_path):
    poll = make_poll_frames(5, at("2025-01-01 00:00:00.000007"), 230.1)
    frames = table(spark, "register_frames", poll[:1])
    payloads.write_messages(
        payloads.build_meter_messages(frames, CATALOG), str(tmp_path / "out")
    )
    (line,) = (
        line for f in tmp_path.glob("out/*.json") for line in f.read_text().splitlines()
    )
    assert json.loads(line) == {
        "site_id": 1,
        "seq": 5,
        "meter": 1,
        "time": "2025-01-01T00:00:00.000007Z",
        "payload": {"frequency": 230.10000610351562},
    }


@pytest.fixture
def database(spark):
    """Create an in-memory Derby database in the test JVM with dummy credentials."""
    session = spark.newSession()
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    for name, value in {
        "url": url,
        "user": "tester",
        "password": "not-a-secret",
    }.items():
        session.conf.set(SETTING_PREFIX + name, value)
    database = Database.from_settings(session)
    database.create_table()
    return database


def test_database_round_trip_is_lossless(spark, folders, database):
    # Timestamps in DST gaps or overlaps of the system or session time zone.
    dst_times = [
        "2025-03-30 02:30",
        "2025-03-09 02:30",
        "2024-10-27 00:30",
        "2024-10-27 01:30",
    ]
    df = load(spark, folders["rough"], "readings").union(
        readings(spark, [{"time": at(time), SUPPLY: 0.1 + 0.2} for time in dst_times])
    )
    assert database.scan().count() == 0
    database.append(df.select(df.columns[::-1]))
    database.create_table()
    assert_same_table(
        database.scan(READINGS_SCHEMA.names).toArrow(), df.toArrow(), tolerance=0
    )
    assert database.scan([SUPPLY]).columns == [SUPPLY]


def test_database_scan_filters_by_site_and_partitions_by_time_range(spark, database):
    times = [at("2025-03-30", 1800 * i) for i in range(20)]
    database.append(
        readings(
            spark, [{"site_id": s, "time": time} for time in times for s in (1, 2)]
        )
    )
    df = database.scan(["time"], Scope(2, times[2], times[17]))
    assert collect_sorted_tuples(df) == [(time,) for time in times[2:18]]
    assert df.rdd.glom().map(len).collect() == [2] * database.connections


def test_database_append_does_not_duplicate_rows_on_task_retry(
    spark, database, monkeypatch
):
    write_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: (write_jdbc(*args), write_jdbc(*args))
    )
    database.append(readings(spark, [{"seq": 1, "time": at("2025-01-01")}] * 2))
    assert database.scan().count() == 2


def test_legacy_single_site_table_maps_to_readings_schema(database):
    database.execute(f"CREATE TABLE house (time TIMESTAMP, {SUPPLY} DOUBLE)")
    times = ["2025-01-02 00:00:00", "2025-01-01 12:00:00", "2025-01-01 12:00:00"]
    for value, time in enumerate(times):
        database.execute(f"INSERT INTO house VALUES ('{time}', {value})")
    df = replace(database, table="house").scan_single_site(9)
    assert df.columns == READINGS_SCHEMA.names
    assert collect_sorted_tuples(df, "site_id", "seq", SUPPLY) == [
        (9, 0, 1),
        (9, 1, 2),
        (9, 2, 0),
    ]


def test_database_time_is_never_null(database):
    database.execute("INSERT INTO readings (site_id, seq) VALUES (1, 1)")
    assert database.scan(["time"]).first().time is not None
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.execute(
            "INSERT INTO readings (site_id, seq, time) VALUES (1, 2, NULL)"
        )


def test_database_requires_settings_and_omits_password_from_repr(spark, database):
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
