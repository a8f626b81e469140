"""Test that every job and report with a reference SQL definition matches its output exactly."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlake.reports import REPORTS
from fleetlake.statements import list_statement_names
from tests.awkward import write_edge_case_dataset
from tests.builders import TABLE_SCHEMAS, add_to_dataset
from tests.compare import assert_matches_definition, get_physical_plan

REPORTS_WITH_SQL = [name for name in list_statement_names() if name in REPORTS]
REPORTS_WITHOUT_SQL = [name for name in REPORTS if name not in REPORTS_WITH_SQL]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return write_edge_case_dataset(tmp_dir)
    if request.param == "empty":
        return add_to_dataset(tmp_dir, **dict.fromkeys(TABLE_SCHEMAS, []))
    return sample_dir


def run_report(spark, data_dir, name):
    result_df = REPORTS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    return result_df.toArrow()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected reports, which run concurrently to keep all cores busy."""
    items = [item for item in request.session.items if item.module is request.module]
    selected_reports = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_report, spark, data_dir, name)
        for name in selected_reports
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_definition(results, data_dir, name):
    assert_matches_definition(results[name].result(), name, data_dir)


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_report_without_sql_definition_runs_successfully(results, name):
    assert results[name].result().num_columns
