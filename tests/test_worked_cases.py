"""Tests each job's output against hand-calculated rows and its expected schema."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from bordereau.jobs import JOBS
from tests.support import assert_same_rows, plain, write_input_tables
from tests.worked import billing, documents, finance, policies, upkeep

CASES = billing.CASES | documents.CASES | finance.CASES | policies.CASES | upkeep.CASES
# These jobs read landing files or stored tables instead of the input tables.
FILE_JOBS = {
    *(
        "ingest_policy_files",
        "ingest_submission_files",
        "landed_policy_headlines",
        "load_landing_folder",
    ),
    *("declare_stored_members", "purge_stored_documents", "publish_stored_tables"),
}
EXPECTED_SCHEMAS = dict(
    entry.split(":", 1)
    for entry in (Path(__file__).parent / "worked/columns.txt")
    .read_text()
    .strip()
    .split("\n\n")
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(job: str, source: str) -> tuple[str, list[tuple]]:
        result_df = JOBS[job](spark, source)
        case = CASES[job]
        return (
            result_df.schema.simpleString(),
            result_df.where(case.where).select(*case.columns.split()).collect(),
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.path == request.path and hasattr(item, "callspec")
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    sources = {
        job: write_input_tables(tmp_path_factory.mktemp("case"), **CASES[job].tables)
        for job in jobs
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_job, job, source) for job, source in sources.items()
        }
        pool.shutdown(cancel_futures=True)


def test_every_input_table_job_has_a_test_case():
    assert set(CASES) == set(EXPECTED_SCHEMAS) == set(JOBS) - FILE_JOBS


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows_and_schema(results, job):
    schema, rows = results[job].result()
    assert_same_rows(map(plain, rows), map(plain, CASES[job].rows))
    assert schema == StructType.fromDDL(EXPECTED_SCHEMAS[job]).simpleString()
