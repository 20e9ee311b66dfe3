"""Check that every job with an SQL definition returns exactly the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from bordereau.definitions import get_sql_definitions
from bordereau.jobs import JOBS
from tests.odd_book import generate_edge_case_tables
from tests.support import assert_same_rows, plain, run_sql, write_input_tables

DEFINITIONS = get_sql_definitions()


class JobRuns(NamedTuple):
    source: str
    expects_rows: bool
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(
    request, spark, strained_spark, sample_folder, tmp_path_factory
) -> Iterator[JobRuns]:
    """Run the selected jobs concurrently on one dataset, since a single small job leaves most cores idle."""
    if request.param == "sample":
        session, source = spark, str(sample_folder / "sf0.01")
    elif request.param == "odd":
        session, source = strained_spark, write_input_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        )
    else:
        session, source = spark, write_input_tables(tmp_path_factory.mktemp("empty"))

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        result_df = JOBS[name](session, source)
        return result_df.columns, list(map(plain, result_df.collect()))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_jobs = [case["job"] for case in cases if case["runs"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield JobRuns(
            source,
            request.param != "empty",
            {name: pool.submit(run_job, name) for name in selected_jobs},
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_output_matches_sql_definition(runs: JobRuns, job: str):
    columns, rows = runs.results[job].result()
    expected_columns, expected_rows = run_sql(runs.source, DEFINITIONS[job])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or not runs.expects_rows
