"""Check that every named query returns no rows for empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.plans import all_queries

QUERIES = all_queries()

# These queries have no unique expected result; test_models and test_diagnostics check their invariants.
QUERIES_WITHOUT_SQL = {
    "approx_load_quantiles",
    "approx_reporting_sites",
    "cluster_load_profiles",
    "detect_heating_faults",
    "disaggregate_appliances",
    "forecast_household_load",
    "heating_limit_fit",
    "impute_boiler_room",
    "predict_daily_consumption",
    "robust_consumption_trend",
    "thin_outdoor_series",
}


@pytest.fixture(scope="module")
def results(request, spark, large, folders):
    """Submit the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name, data):
        return QUERIES[name](
            large if data == "rough" else spark, folders[data]
        ).toArrow()

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {(p["name"], p["data"]): pool.submit(run_query, **p) for p in selected_params}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_no_rows(results, name, data):
    assert results[name, data].result().num_rows == 0
