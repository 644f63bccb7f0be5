"""Tests that every job with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nextbuy.definitions import sql_definition
from nextbuy.jobs import JOBS
from tests.comparing import assert_tables_equal, run_sql
from tests.shops import (
    LARGE_DATA_CONF,
    generate_edge_case_tables,
    session_settings,
    write_tables,
)

# Dataset fixture name and Spark config overrides for each test case.
CASES = {
    "ordinary": ("small_shop", {}),
    "heavy keys": ("small_shop", LARGE_DATA_CONF),
    "awkward and lopsided": ("lopsided_shop", {}),
    "awkward with heavy copies": ("awkward_shop", LARGE_DATA_CONF),
}


@pytest.fixture(scope="module")
def lopsided_shop(tmp_path_factory) -> str:
    """Write a degenerate dataset and return its path.

    It has no train split, a single-class validation split, no updates, reports or users,
    and missing-value placeholders as target brands.
    """
    tables = generate_edge_case_tables(seed=5)
    for example in tables["examples"]:
        if example["split"] != "test":
            example.update(split="validation", target=0)
    tables |= {
        "target_brands": [{"brand": "NA"}, {"brand": ""}],
        "item_updates": [],
        "run_reports": [],
        "users": [],
    }
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(scope="module", params=list(CASES))
def results(spark, request):
    """Return the case's dataset path and a future per selected job. The jobs are tiny, so they run concurrently."""
    fixture_name, settings = CASES[request.param]
    source = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["results"] == request.param
    ]
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return source, {
            job: pool.submit(lambda job=job: job(spark, source).toArrow())
            for job in jobs
        }


@pytest.mark.parametrize(
    "job", list(filter(sql_definition, JOBS)), ids=lambda job: job.__name__
)
def test_result_matches_sql_definition(results, job):
    source, futures = results
    assert_tables_equal(futures[job].result(), run_sql(source, sql_definition(job)))
