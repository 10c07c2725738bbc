"""Compare chunked operators with unchunked windows and brute force across many chunk boundaries."""

import itertools
import random
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlake.operators import ordered
from meterlake.operators.joins import asof_join, nearest_join, lookup_join
from meterlake.operators.neighbourhood import (
    centred_mean,
    centred_window_bounds,
    apply_row_window,
)
from meterlake.operators.ordered import BY_SEQ, BY_TIME
from meterlake.operators.ranking import lower_median, with_rank
from meterlake.operators.reshape import conform_to_schema
from meterlake.operators.runs import find_runs, first_value, last_value, merge_intervals
from meterlake.schema import OUTDOOR, READINGS_SCHEMA
from tests.building import at, readings, collect_dicts, collect_sorted_tuples
from tests.comparing import assert_same_table

AXES = {
    "days": BY_TIME,
    "seconds": replace(BY_TIME, chunk_sql="unix_seconds(time)"),
    "minutes": replace(BY_TIME, chunk_sql="unix_seconds(time) div 300"),
    "blocks": replace(BY_SEQ, chunk_sql="seq div 7"),
}


def random_series(spark, seed, rows_per_site=150):
    """Generate three sites with timestamp ties, multi-day gaps, nulls and unordered ``seq``, plus a one-row site."""
    rng = random.Random(seed)
    rows = [{"site_id": 9, "time": at("2025-01-01"), OUTDOOR: 1.0}]
    for site in (1, 2, 3):
        seconds = 0
        for seq in rng.sample(range(-200, 200), rows_per_site):
            seconds += rng.choices(
                [0, 30, 60, 120, 20_000, 400_000], [4, 10, 10, 4, 2, 1]
            )[0]
            value = rng.choice([None, None, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0])
            time = at("1969-12-20", seconds)
            rows.append({"site_id": site, "seq": seq, "time": time, OUTDOOR: value})
    df = readings(spark, rows).select(
        "site_id", "seq", "time", F.col(OUTDOOR).alias("x")
    )
    return df.repartition(5)


def unchunked_window(axis):
    return Window.partitionBy(*axis.keys).orderBy(*axis.order)


def assert_same_rows(actual, expected):
    assert_same_table(actual.select(expected.columns).toArrow(), expected.toArrow())


@pytest.fixture(params=AXES)
def axis(request):
    return AXES[request.param]


def test_with_previous_matches_lag(spark, axis):
    df = random_series(spark, 1)
    window = unchunked_window(axis)
    actual = ordered.with_previous(df, ["x"], axis)
    actual = actual.withColumns({"a": F.col("previous.seq"), "b": F.col("previous.x")})
    expected = df.withColumns(
        {"a": F.lag("seq").over(window), "b": F.lag("x").over(window)}
    )
    assert_same_rows(actual, expected)


def test_non_null_neighbours_match_unchunked_window(spark, axis):
    df = random_series(spark, 2)
    window = unchunked_window(axis)
    expected = df.withColumns(
        {
            "x_before": F.last("x", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "x_after": F.first("x", True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(ordered.with_non_null_neighbours(df, ["x"], axis), expected)


def test_running_aggregates_match_unchunked_window(spark, axis):
    df = random_series(spark, 3)
    value = F.col("x") * F.abs("seq")
    preceding = unchunked_window(axis).rowsBetween(Window.unboundedPreceding, -1)
    actual = ordered.with_preceding_max(df, "most", value, axis)
    actual = ordered.with_preceding_sum(actual, "total", value, axis)
    expected = df.withColumns(
        {
            "most": F.max(value).over(preceding),
            "total": F.zeroifnull(F.sum(value).over(preceding)),
        }
    )
    assert_same_rows(actual, expected)


def test_latest_record_preserves_nulls(spark):
    rows = [
        {"seq": 9, "time": at("2025-01-01 10:00"), OUTDOOR: 1.0},
        {"seq": 2, "time": at("2025-01-01 11:00"), OUTDOOR: 2.0},
        {"seq": 3, "time": at("2025-01-01 11:00")},
    ]
    assert collect_sorted_tuples(
        ordered.latest(readings(spark, rows * 2)), "seq", OUTDOOR
    ) == [(3, None)]


@pytest.mark.parametrize(
    "width, min_values, tile_s",
    [(5, None, 86400), (60, 44, 3600), (6, 1, 10**9), (2, 2, 60), (1, 1, 60)],
)
@pytest.mark.parametrize("bounded", [False, True])
def test_centred_mean_matches_pandas(spark, width, min_values, tile_s, bounded):
    def add_rolling_mean(df, window):
        return df.withColumn(
            "mean", centred_mean("x", window, width, min_values, bounded)
        )

    df = random_series(spark, 4)
    result = apply_row_window(
        df, *centred_window_bounds(width), add_rolling_mean, tile_s=tile_s
    )
    pdf = result.toArrow().to_pandas().sort_values(["site_id", "time", "seq"])
    expected = pdf.groupby("site_id")["x"].transform(
        lambda x: x.rolling(width, center=True, min_periods=min_values).mean()
    )
    assert len(pdf) == df.count() and expected.notna().any()
    pd.testing.assert_series_equal(pdf["mean"], expected, check_names=False)


@pytest.mark.parametrize("max_gap_s, min_rows", [(None, 1), (60, 1), (30_000, 3)])
@pytest.mark.parametrize("cuts", ["days", "seconds", "minutes"])
def test_find_runs_matches_sequential_scan(spark, cuts, max_gap_s, min_rows):
    df, runs = random_series(spark, 5).dropna(), []
    for row in collect_dicts(df.orderBy("site_id", "time", "seq")):
        previous = runs[-1][-1] if runs else {"site_id": None}
        same_site_and_value = (
            previous["site_id"] == row["site_id"] and previous["x"] == row["x"]
        )
        if same_site_and_value and (row["time"] - previous["time"]).total_seconds() <= (
            max_gap_s or 1e9
        ):
            runs[-1].append(row)
        else:
            runs.append([row])
    expected = [
        (first["site_id"], first["seq"], last["seq"], first["time"], last["time"], n)
        for first, last, n in ((run[0], run[-1], len(run)) for run in runs)
        if n >= min_rows
    ]
    aggregates = {"start": (first_value, "seq"), "end": (last_value, "seq")}
    actual = find_runs(
        df, "x", aggregates, max_gap_s, F.col("n") >= min_rows, AXES[cuts]
    )
    columns = "site_id", "start", "end", "first_time", "last_time", "n"
    assert collect_sorted_tuples(actual, *columns) == sorted(expected)


def test_merge_intervals_handles_nested_intervals(spark):
    def make_interval(start_s, end_s, n):
        return "a", at("2025-01-01", start_s), at("2025-01-01", end_s), n

    disjoint = make_interval(1030.001, 1040, 8)
    rows = [
        make_interval(0, 900, 1),
        make_interval(10, 20, 2),
        make_interval(960, 970, 4),
        disjoint,
    ]
    intervals = spark.createDataFrame(rows, ["key", "first_time", "last_time", "n"])
    merged = merge_intervals(intervals, ["key"], 60, "n")
    assert collect_sorted_tuples(merged) == [make_interval(0, 970, 7), disjoint]


def test_asof_join_matches_latest_strictly_preceding_row(spark):
    right_df = random_series(spark, 6)
    left_df = random_series(spark, 7).union(right_df).drop("x")
    right_keys = collect_sorted_tuples(right_df, "site_id", "time", "seq")
    joined = collect_dicts(asof_join(left_df, right_df, "fact"))
    assert len(joined) == left_df.count()
    for row in joined:
        site, matched = row["site_id"], row["fact"]
        preceding = [
            key
            for key in right_keys
            if key[0] == site and key < (site, row["time"], row["seq"])
        ]
        assert (matched and (site, matched["time"], matched["seq"])) == max(
            preceding, default=None
        )


@pytest.mark.parametrize("tolerance_s", [30, 30_000])
def test_nearest_join_prefers_earlier_row_on_ties(spark, tolerance_s):
    left_df = random_series(spark, 8)
    right_df = left_df.where(F.col("x") > 1).select("site_id", "time").distinct()
    times = collect_sorted_tuples(right_df)
    joined = collect_dicts(nearest_join(left_df, right_df, "fact", tolerance_s))
    assert len(joined) == left_df.count()
    for row in joined:
        candidates = (time for site, time in times if site == row["site_id"])
        distances = (
            (abs((time - row["time"]).total_seconds()), time) for time in candidates
        )
        _, nearest = min(
            (pair for pair in distances if pair[0] <= tolerance_s), default=(0, None)
        )
        assert (row["fact"] and row["fact"]["time"]) == nearest


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "session, method", [("spark", "BroadcastHashJoin"), ("large", "_salt")]
)
def test_broadcast_and_salted_lookup_joins_match_plain_join(
    request, capsys, session, method, how
):
    spark = request.getfixturevalue(session)
    df = random_series(spark, 9)
    lookup = spark.sql(
        "from values (1L, 'a'), (1L, 'b'), (2L, 'c'), (5L, 'd') t(site_id, name)"
    )
    joined = lookup_join(df, lookup, ["site_id"], how)
    joined.explain()
    assert method in capsys.readouterr().out
    assert_same_rows(joined, df.join(lookup, "site_id", how))


def test_tied_rows_have_equal_rank(spark):
    df = random_series(spark, 10).dropna()
    score = F.round(F.col("seq") / 9) * F.col("x")
    expected = (
        F.rank().over(Window.partitionBy("site_id").orderBy(score.desc())).cast("long")
    )
    actual = with_rank(df, "rank", ["site_id"], score, band=4, salt_by="seq")
    assert_same_rows(actual, df.withColumn("rank", expected))


@pytest.mark.parametrize("rows_per_site", [20, 21])
def test_lower_median(spark, rows_per_site):
    df = random_series(spark, 11, rows_per_site).withColumn(
        "v", F.floor(F.col("seq") / 30)
    )
    groups = (
        list(g)
        for _, g in itertools.groupby(
            collect_sorted_tuples(df, "site_id", "v"), lambda r: r[0]
        )
    )
    expected = [group[(len(group) - 1) // 2] for group in groups]
    assert (
        collect_sorted_tuples(lower_median(df, ["site_id"], "v", "median")) == expected
    )


def test_conform_to_schema_matches_by_name_and_rejects_violations(spark):
    df = readings(spark, [{"time": at("2025-01-01"), OUTDOOR: 2.0}])
    reordered_df = df.select(OUTDOOR, "time", "seq", "site_id")
    assert collect_dicts(
        conform_to_schema(reordered_df, READINGS_SCHEMA)
    ) == collect_dicts(df)
    with pytest.raises(ValueError, match="does not have"):
        conform_to_schema(reordered_df.withColumn("extra", F.lit(1)), READINGS_SCHEMA)
    with pytest.raises(ValueError, match="missing"):
        conform_to_schema(reordered_df.drop("seq"), READINGS_SCHEMA)
    with pytest.raises(Exception, match="time must not be null"):
        conform_to_schema(
            reordered_df.withColumn("time", F.lit(None).cast("timestamp")),
            READINGS_SCHEMA,
        ).collect()
