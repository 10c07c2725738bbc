import shutil

import pytest

from meterlake import cli
from meterlake.plans import all_queries, reference_sql
from meterlake.schema import READINGS_SCHEMA
from meterlake.sources.logs import scan_daily_logs
from meterlake.sources.tables import scan
from tests.building import at, collect_sorted_tuples
from tests.comparing import assert_matches_sql


@pytest.fixture
def rough(folders):
    return folders["rough"]


@pytest.fixture
def run(spark, rough, tmp_path):
    """Return a CLI runner that expands ``{in}`` and ``{out}`` to the input and temp directories."""

    def run_command(line):
        cli.main(
            [arg.format(**{"in": rough, "out": tmp_path}) for arg in line.split()],
            spark,
        )

    for name in ("register_frames", "w1_dumps", "sensor_messages", "readings"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{rough}/{name}.parquet", tmp_path / name)
    return run_command


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())


@pytest.mark.parametrize(
    "line", ["", "query --name nothing --tables x", "lookup --tables x"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.main(line.split())


def test_results_are_printed_or_written_to_parquet(spark, run, rough, tmp_path, capsys):
    run("lookup --tables {in} --quantity frequency --meter 2")
    assert "frequency_2" in capsys.readouterr().out
    run("query --name daily_consumption --tables {in} --output {out}/result")
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result_df, rough, reference_sql("daily_consumption"))


@pytest.mark.parametrize(
    "line",
    [
        "query --name panel_outdoor_trend --tables {in} --now 2025-03-20T06:00",
        "query --name row_deltas --tables {in} --start 2025-03-20 --end 2025-03-20T07:00+01:00",
        "show-dashboard --source {in}/readings.parquet --now 2025-03-20T06:00",
    ],
)
def test_filters_by_site_and_time_range(spark, run, rough, tmp_path, line):
    run(line + " --site 0 --output {out}/result")
    result_keys = set(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/result"), "site_id", "seq"
        )
    )
    source_rows = collect_sorted_tuples(
        scan(spark, f"{rough}/readings.parquet", READINGS_SCHEMA),
        "site_id",
        "seq",
        "time",
    )
    start = at("2025-03-20")
    end = at("2025-03-20 06:00")
    assert result_keys and result_keys == {
        row[:2] for row in source_rows if row[0] == 0 and start <= row[2] <= end
    }


@pytest.mark.parametrize(
    "line, expected",
    [
        (
            "query --name with_local_calendar --tables {in} --site 11 --zone Asia/Tokyo",
            "04-01 08:00",
        ),
        (
            "smooth --source {out}/readings --column frequency_2 --width 3",
            "frequency_2_mean",
        ),
        (
            "disaggregate --source {out}/readings --wiring {in}/appliance_wiring.parquet",
            "background",
        ),
    ],
)
def test_options_are_reflected_in_output(run, capsys, line, expected):
    run(line)
    assert expected in capsys.readouterr().out


def test_log_and_export_commands(spark, run, rough, tmp_path):
    run("write-logs --dumps {out}/w1_dumps --target {out}/logs --zone Europe/Berlin")
    logs_df = scan_daily_logs(spark, f"{tmp_path}/logs")
    assert_matches_sql(logs_df, rough, reference_sql("write_daily_logs"))
    run(
        "load-logs --source {in}/log_lines.parquet --target {out}/a --quarantine {out}/b"
    )
    run(
        "load-exports --source {in}/export_lines.parquet --target {out}/c --quarantine {out}/d"
    )
    (tmp_path / "old.csv").write_text("time,x\n2025-01-01 00:00:00" + ",1" * 33)
    run(
        "load-exports --raw --site-id 4 --source {out}/old.csv --target {out}/e --quarantine {out}/f"
    )
    assert all(any((tmp_path / name).rglob("*.parquet")) for name in "abcdef")

    run(
        "load-logs --raw --source {out}/logs --target {out}/reloaded --quarantine {out}/g"
    )
    valid_df = logs_df.dropna().filter("device_id like '28-%'")
    columns = "site_id", "device_id", "celsius"
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/reloaded"), *columns)
        == collect_sorted_tuples(valid_df, *columns)
        != []
    )


@pytest.mark.parametrize(
    "line",
    [
        "merge-exports --tables {in} --quarantine {out}/invalid",
        "load-readings --source {out}/readings",
        "write-series --source {out}/readings",
        "merge-temperatures --tables {in}",
        "update-daily-stats --source {out}/readings",
        "stream-table --kind supply-return-spread --source {out}/sensor_messages --tables {in}"
        " --checkpoint {out}/checkpoint --period 0",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_write_parquet_to_target(run, tmp_path, line):
    run(line + " --target {out}/target")
    assert any((tmp_path / "target").rglob("*.parquet"))
