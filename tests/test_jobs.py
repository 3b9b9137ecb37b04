"""Check every built-in job against its SQL definition on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_same_table, run_sql
from tierwright.definitions import get_definition, has_definition
from tierwright.jobs import all_jobs

JOBS = all_jobs()
UNSCALABLE_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Submit all selected jobs up front, since running them serially would leave most cores idle."""

    def run_job(job, dataset):
        result_df = JOBS[job](spark, data_dirs[dataset])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().sparkPlan().toString(),
        )

    selected = [item for item in request.session.items if "runs" in item.fixturenames]
    cases = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["data"]) for item in selected
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_plan_and_output(runs, data_dirs, job, data):
    result, plan = runs[job, data].result()
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]
    if has_definition(job):
        assert_same_table(result, run_sql(data_dirs[data], get_definition(job)))
    else:
        assert (result.num_rows == 0) == (data == "empty")


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
