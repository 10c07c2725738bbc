"""Tests for queries with no unique expected result, using invariants or held-out data."""

import itertools
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from meterlake.analyses import dashboard, fleet, forecasts, weather
from meterlake.operators.clustering import k_means
from meterlake.operators.regression import fit_hinge, fit_least_absolute_deviations
from meterlake.schema import BOILER_ROOM, HEAT_PUMP_ENERGY, HOUSE_POWER, OUTDOOR
from meterlake.sources.tables import load
from tests.building import at, readings, collect_sorted_tuples


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module", params=["sample", "rough"])
def rows(request, spark, folders):
    return load(spark, folders[request.param], "readings")


@pytest.fixture(scope="module")
def sample(spark, folders):
    return load(spark, folders["sample"], "readings")


def with_calendar(df):
    pdf = to_pandas(df)
    local_time = pdf.time.dt.tz_convert("Europe/Berlin")
    return pdf.assign(local_date=local_time.dt.date, hour=local_time.dt.hour)


def aggregate_daily(df, full_days_only):
    pdf = with_calendar(df).dropna(
        subset=[OUTDOOR, HEAT_PUMP_ENERGY] if full_days_only else []
    )
    grouped = pdf.groupby(["site_id", "local_date"])
    spans = (
        grouped[[HEAT_PUMP_ENERGY, "time"]].max()
        - grouped[[HEAT_PUMP_ENERGY, "time"]].min()
    )
    days = pd.DataFrame({"x": grouped[OUTDOOR].mean(), "y": spans[HEAT_PUMP_ENERGY]})
    if full_days_only:
        days = days[(spans.time >= timedelta(hours=20)) & (days.y <= 200)]
    return days[days.y > 1].dropna().reset_index()


def test_quantiles_are_within_rank_error_bound(rows):
    pdf = with_calendar(rows)
    result = to_pandas(fleet.load_quantiles(rows))
    assert len(result) == 48
    for group in result.itertuples():
        values = np.sort(
            pdf[pdf.hour == group.hour][f"total_power_{group.meter}"].dropna()
        )
        assert group.n == len(values)
        for name, q in fleet.QUANTILES.items():
            ranks = np.flatnonzero(values == getattr(group, name)) + 1
            assert np.abs(ranks - q * group.n).min() <= 0.002 * group.n + 1


def assert_site_counts_are_close(df):
    pdf = to_pandas(df.select("site_id", "time"))
    result = to_pandas(fleet.reporting_sites(df))
    dates = pdf.time.dt.date
    assert sorted(result.utc_date) == sorted(set(dates))
    for day in result.itertuples():
        day_site_ids = pdf.site_id[dates == day.utc_date]
        week_site_ids = pdf.site_id[
            dates.between(day.utc_date - timedelta(6), day.utc_date)
        ]
        assert day.n == len(day_site_ids)
        assert day.sites_day == approx(day_site_ids.nunique(), rel=0.05, abs=2)
        assert day.sites_week == approx(week_site_ids.nunique(), rel=0.05, abs=2)


def test_approx_site_counts_are_within_tolerance(rows):
    assert_site_counts_are_close(rows)


def test_approx_site_counts_are_within_tolerance_at_high_cardinality(spark):
    time = F.timestamp_seconds(F.col("id") * 5).alias("time")
    assert_site_counts_are_close(
        spark.range(200_000).select(time, F.expr("id div 2 as site_id"))
    )


def assert_converged(result, k):
    vectors = np.stack(result.profile)
    labels = result.cluster.to_numpy()
    assert set(labels) == set(range(k))
    centroids = np.stack([vectors[labels == label].mean(axis=0) for label in range(k)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert result.distance.to_numpy() == approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99


def test_households_are_clustered_by_profile(rows):
    means = with_calendar(rows).pivot_table(HOUSE_POWER, "site_id", "hour").dropna()
    result = to_pandas(fleet.cluster_load_profiles(rows)).sort_values("site_id")
    assert list(result.site_id) == list(means.index)
    assert np.stack(result.profile) == approx(
        means.div(means.sum(axis=1), axis=0).to_numpy()
    )
    assert_converged(result, min(4, len(means)))


@pytest.mark.parametrize(
    "vectors, k",
    [
        ([[0.1, 0.7]] * 9, 1),
        ([[0.1, 0.7]] * 50 + [[0.3, 0.3]], 2),
        ([[0.0, 0.0]] * 50 + [[1e-9, 0.0], [5.0, 5.0], [9.0, 9.0]], 4),
        ([[0.1 + ulps * 2**-56, 0.7] for ulps in range(5)] * 37, 4),
        (np.random.default_rng(1).random((600, 2)).tolist(), 4),
    ],
    ids=["one point", "two points", "a near copy", "rounding noise", "no structure"],
)
def test_k_means_produces_no_empty_clusters(spark, vectors, k):
    points = spark.createDataFrame(
        list(enumerate(vectors)), "id long, profile array<double>"
    )
    assert_converged(to_pandas(k_means(points, "profile", "id", 4)), k)


def brute_force_min_mae(x, y):
    """Return the minimum MAE of a linear fit by trying all point pairs; an optimal line passes through two points."""
    pairs = (
        (i, j) for i, j in itertools.combinations(range(len(x)), 2) if x[i] != x[j]
    )
    lines = (y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i]) for i, j in pairs)
    return min(np.abs(y - line).mean() for line in lines)


def assert_minimizes_mae(fit, x, y):
    assert fit.n == len(x)
    assert fit.mean_abs_error == approx(
        np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-6
    )
    assert fit.mean_abs_error == approx(brute_force_min_mae(x, y), abs=1e-6)


def test_robust_trend_minimizes_mae(rows):
    sites = {
        s: d for s, d in aggregate_daily(rows, False).groupby("site_id") if len(d) >= 5
    }
    sites = {site: days for site, days in sites.items() if np.ptp(days.x) >= 1}
    fits = to_pandas(weather.robust_consumption_trend(rows))
    assert sites and sorted(fits.site_id) == sorted(sites)
    for fit in fits.itertuples():
        assert_minimizes_mae(
            fit, sites[fit.site_id].x.values, sites[fit.site_id].y.values
        )


def test_robust_regression_handles_ties_and_extreme_outliers(spark):
    rng, groups = np.random.default_rng(2), {}
    for group in range(40):
        x = np.append(rng.integers(0, 5, rng.integers(0, 12)), [0.0, 1.0])
        groups[group] = x, rng.choice([0, 0, 0, 1, 1e7], len(x)) + 30 - 2 * x
    points = [
        (g, float(a), float(b)) for g, (x, y) in groups.items() for a, b in zip(x, y)
    ]
    fits = fit_least_absolute_deviations(
        spark.createDataFrame(points, ["g", "x", "y"]), ["g"], "x", "y"
    )
    for fit in to_pandas(fits).itertuples():
        assert_minimizes_mae(fit, *groups.pop(fit.g))
    assert not groups


def test_heating_limit_fit_matches_grid_search(rows):
    def compute_rmse(days, limit, slope):
        return np.std(days.y - slope * np.maximum(limit - days.x, 0))

    def compute_best_rmse(days, limit):
        design_matrix = np.column_stack(
            [np.maximum(limit - days.x, 0), np.ones(len(days))]
        )
        return compute_rmse(
            days, limit, np.clip(np.linalg.lstsq(design_matrix, days.y)[0][0], 0, 50)
        )

    sites = {
        s: days
        for s, days in aggregate_daily(rows, True).groupby("site_id")
        if len(days) >= 10
    }
    fits = to_pandas(weather.heating_limit_fit(rows))
    assert sites and sorted(fits.site_id) == sorted(sites)
    for fit in fits.itertuples():
        days = sites[fit.site_id]
        predicted = fit.base_kwh + fit.kwh_per_kelvin * np.maximum(
            fit.heating_limit - days.x, 0
        )
        assert fit.n == len(days) and 0 <= fit.kwh_per_kelvin <= 50
        assert fit.rmse == approx(np.sqrt(np.mean((days.y - predicted) ** 2)), abs=1e-6)
        min_rmse = min(
            compute_best_rmse(days, limit) for limit in np.arange(8, 22.5, 0.5)
        )
        assert fit.rmse == approx(min_rmse, abs=1e-6)


@pytest.mark.parametrize(
    "xs, law, expected",
    [
        (
            range(25),
            lambda x: 4 + 2 * max(14.5 - x, 0),
            {"knot": 14.5, "base": 4, "slope": 2},
        ),
        (range(30, 40), lambda x: 7, {"base": 7, "slope": 0, "rmse": 0}),
        (range(10), lambda x: x, {"slope": 0}),
        (range(5), lambda x: -90 * x, {"slope": 50}),
    ],
    ids=["exact", "always warm", "rising", "too steep"],
)
def test_hinge_fit(spark, xs, law, expected):
    points = spark.createDataFrame(
        [(1, float(x), float(law(x))) for x in xs], ["g", "x", "y"]
    )
    fit = fit_hinge(points, ["g"], "x", "y", weather.HEATING_LIMITS, 50).first()
    assert {name: fit[name] for name in expected} == approx(expected, abs=1e-6)


def assert_valid_downsampling(df):
    def group_by_site_and_day(pdf):
        pdf = pdf.assign(t=pdf.time.astype("int64") / 1e6).sort_values("t")
        return dict(list(pdf.groupby(["site_id", pdf.time.dt.date])))

    def compute_max_error(day, retained):
        return np.abs(
            np.interp(day.t, retained.t, retained[OUTDOOR]) - day[OUTDOOR]
        ).max()

    points = to_pandas(df).dropna(subset=OUTDOOR).sort_values("seq")
    days = group_by_site_and_day(
        points.drop_duplicates(["site_id", "time"], keep="last")
    )
    downsampled = group_by_site_and_day(to_pandas(dashboard.thin_series(df)))
    assert days.keys() == downsampled.keys()
    for key, day in days.items():
        retained = downsampled[key]
        assert retained.t.is_unique and (retained.t.min(), retained.t.max()) == (
            day.t.min(),
            day.t.max(),
        )
        assert set(zip(retained.t, retained[OUTDOOR])) <= set(zip(day.t, day[OUTDOOR]))
        assert compute_max_error(day, retained) <= 0.5 + 1e-9
        assert all(
            compute_max_error(day, retained.drop(index=i)) > 0.5 + 1e-11
            for i in retained.index[1:-1]
        )


def test_downsampling_stays_within_tolerance_without_redundant_points(rows):
    assert_valid_downsampling(rows)


def test_downsampling_handles_high_frequency_data(spark):
    random_walk = np.random.default_rng(3).choice([-1 / 16, 0, 1 / 16], 5000).cumsum()
    points = [
        {"time": at("2025-01-01 23:00", i), OUTDOOR: c}
        for i, c in enumerate(random_walk)
    ]
    assert_valid_downsampling(readings(spark, points))


def mean_error(actual, predicted):
    assert np.isfinite(predicted).all()
    return np.abs(actual - predicted).mean()


def perturb_held_out(df, column, held_out_df, join_keys):
    """Scale ``column`` by 1.25 in rows that match ``held_out_df`` on ``join_keys``."""
    flagged_df = df.join(
        held_out_df.select(*join_keys, F.lit(True).alias("hit")), join_keys, "left"
    )
    return flagged_df.withColumn(
        column, F.col(column) * F.when(F.col("hit"), 1.25).otherwise(1)
    )


def test_daily_prediction_beats_mean_baseline_without_leakage(sample):
    days = aggregate_daily(sample, True)
    sites = days.groupby("site_id")
    day_count = sites.y.transform("size")
    is_test = (day_count >= 10) & (sites.cumcount(ascending=False) < day_count // 5)
    prediction = forecasts.predict_daily_consumption(sample)
    keys = ["site_id", "local_date"]
    result = to_pandas(prediction.orderBy(keys))
    assert result[keys].values.tolist() == days[is_test][keys].values.tolist()
    assert result[["temperature", "kwh"]].values == approx(
        days[is_test][["x", "y"]].values
    )
    baseline = result.site_id.map(days[~is_test].groupby("site_id").y.mean())
    assert mean_error(result.kwh, result.predicted_kwh) <= 0.5 * mean_error(
        result.kwh, baseline
    )

    perturbed_df = perturb_held_out(
        dashboard.with_local_calendar(sample), HEAT_PUMP_ENERGY, prediction, keys
    )
    perturbed_result = to_pandas(
        forecasts.predict_daily_consumption(perturbed_df).orderBy(keys)
    )
    assert perturbed_result.predicted_kwh.values == approx(result.predicted_kwh.values)


def test_load_forecast_beats_median_baseline_without_leakage(sample):
    pdf = to_pandas(sample).dropna(subset=HOUSE_POWER)
    hours = (
        pdf.groupby(["site_id", pdf.time.dt.floor("h")])[HOUSE_POWER]
        .mean()
        .reset_index()
    )
    sites = hours.groupby("site_id")
    is_test = (sites.time.transform("size") >= 192) & (
        sites.cumcount(ascending=False) < 24
    )
    forecast = forecasts.forecast_household_load(sample)
    keys = ["site_id", "hour_start"]
    result = to_pandas(forecast.orderBy(keys))
    assert (
        result[keys].values.tolist()
        == hours[is_test][["site_id", "time"]].values.tolist()
    )
    assert result.actual_kw.values == approx(hours[is_test][HOUSE_POWER].values)
    baseline = result.site_id.map(
        hours[~is_test].groupby("site_id")[HOUSE_POWER].median()
    )
    mae = mean_error(result.actual_kw, result.predicted_kw)
    assert mae <= 0.7 * mean_error(result.actual_kw, baseline)

    hourly = sample.withColumn("hour_start", F.date_trunc("hour", "time"))
    perturbed_result = forecasts.forecast_household_load(
        perturb_held_out(hourly, HOUSE_POWER, forecast, keys)
    )
    assert to_pandas(perturbed_result.orderBy(keys)).predicted_kw.values == approx(
        result.predicted_kw.values
    )


def test_load_forecast_handles_unseen_hour(spark):
    times = [at("2025-01-01 12:00", day * 86400) for day in range(3)] + [
        at("2025-01-05 03:00")
    ]
    df = readings(
        spark, [{"time": t, HOUSE_POWER: kw} for t, kw in zip(times, [1, 2, 9, 5])]
    )
    forecast = forecasts.forecast_household_load(df, horizon=1, min_hours=4)
    assert collect_sorted_tuples(forecast, "actual_kw", "predicted_kw") == [(5, 2)]


def test_imputation_covers_all_missing_and_held_out_room_temperatures(rows):
    pdf = to_pandas(rows).drop_duplicates(["site_id", "seq"]).dropna(subset=OUTDOOR)
    is_valid = pdf[BOILER_ROOM].between(-20, 60)
    is_held_out = pdf.time.dt.hour % 4 == 0
    has_enough_training_data = (is_valid & ~is_held_out).groupby(pdf.site_id).transform(
        "sum"
    ) >= 50
    result = to_pandas(forecasts.impute_boiler_room(rows))
    for kind, mask in {
        "test": is_valid & is_held_out,
        "missing": pdf[BOILER_ROOM].isna(),
    }.items():
        actual = result[result.kind == kind]
        expected = pdf[mask & has_enough_training_data]
        assert sorted(zip(actual.site_id, actual.seq)) == sorted(
            zip(expected.site_id, expected.seq)
        )
    assert len(result) and np.isfinite(result.estimate).all()


def test_imputation_beats_mean_baseline_without_leakage(sample):
    pdf = to_pandas(sample).drop_duplicates(["site_id", "seq"]).dropna(subset=OUTDOOR)
    train_pdf = pdf[pdf[BOILER_ROOM].between(-20, 60) & (pdf.time.dt.hour % 4 != 0)]
    test_df = forecasts.impute_boiler_room(sample).where("kind = 'test'")
    keys = ["site_id", "seq"]
    result = to_pandas(test_df.orderBy(keys))
    baseline = result.site_id.map(train_pdf.groupby("site_id")[BOILER_ROOM].mean())
    mae = mean_error(result[BOILER_ROOM], result.estimate)
    assert mae <= 0.5 * mean_error(result[BOILER_ROOM], baseline)

    perturbed_result = forecasts.impute_boiler_room(
        perturb_held_out(sample, BOILER_ROOM, test_df, keys)
    )
    estimates = to_pandas(
        perturbed_result.where("kind = 'test'").orderBy(keys)
    ).estimate
    assert estimates.values == approx(result.estimate.values)


def test_imputation_uses_outdoor_temperature_without_nearby_observations(spark):
    observed_rows = [
        {
            "time": at("2025-03-01", i * 3600),
            OUTDOOR: i % 20,
            BOILER_ROOM: 15 + i % 20 / 4,
        }
        for i in range(80)
    ]
    old_rows = [
        {"time": at("2024-12-01"), OUTDOOR: -8},
        {"time": at("2024-12-02"), OUTDOOR: 85},
    ]
    result = forecasts.impute_boiler_room(
        readings(spark, old_rows + observed_rows), hold_out_every_hours=None
    )
    assert dict(collect_sorted_tuples(result, "seq", "estimate")) == approx(
        {0: 13, 1: 17.3}, abs=0.1
    )
