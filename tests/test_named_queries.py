"""Test named queries against reference SQL on recorded and edge-case captures, and on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_market
from tests.support import assert_same_rows, capture_dir, run_sql, write_capture
from ticklane import plans
from ticklane.operators.series import SLICE_ROWS_SETTING

QUERIES = plans.get_named_queries()
STATEMENTS = plans.get_sql_statements()

# The edge-case capture also runs with an unusual time zone and forced series slicing.
SETTINGS = {
    "odd": {"spark.sql.session.timeZone": "Asia/Kathmandu", SLICE_ROWS_SETTING: "40"}
}


@pytest.fixture(scope="module")
def captures(spark, tmp_path_factory):
    return {
        "recorded": capture_dir("sf0.01"),
        "odd": odd_market.write(tmp_path_factory.mktemp("odd")),
        "empty": write_capture(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, captures):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, capture: str):
        isolated_spark = spark.newSession()
        for setting, value in SETTINGS.get(capture, {}).items():
            isolated_spark.conf.set(setting, value)
        return QUERIES[name](isolated_spark, captures[capture]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["capture"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("capture", ["recorded", "odd"])
def test_query_matches_reference_sql(name, capture, captures, results):
    expected = run_sql(captures[capture], STATEMENTS[name])
    actual = results[name, capture].result()
    assert expected.num_rows > 0
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("capture", ["empty"])
def test_query_handles_empty_tables(name, capture, results):
    expected_count = 1 if name == "approx_feed_coverage" else 0
    assert results[name, capture].result().num_rows == expected_count
