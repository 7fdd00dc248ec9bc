"""Check that every query with an exact result matches its reference SQL in rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.registry import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.settings import LARGE_DATA_SETTINGS, settings
from tests.support.sql import SQL_BY_NAME


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    large_data_session = spark.newSession()
    setups = {name: (spark, data_dir) for name, data_dir in datasets.items()}
    setups["awkward as if huge"] = large_data_session, datasets["awkward"]

    def compare(name, setup):
        session, data_dir = setups[setup]
        assert_matches_sql(
            QUERIES[name](session, data_dir), SQL_BY_NAME[name], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with settings(large_data_session, LARGE_DATA_SETTINGS), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            (case["name"], case["setup"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "setup", ["ordinary", "awkward", "empty", "awkward as if huge"]
)
@pytest.mark.parametrize("name", SQL_BY_NAME)
def test_query_matches_sql(comparisons, name, setup):
    comparisons[name, setup].result()
