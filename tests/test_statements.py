"""Test that every exact query matches its reference SQL and has a scalable physical plan."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from biblake.cli import get_batch_jobs
from biblake.statements import has_statement, statement
from tests.comparison import assert_matches_sql, physical_plan
from tests.folders import sample_dir

JOBS_WITH_SQL = [name for name in get_batch_jobs() if has_statement(name)]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"messy": messy_dir, "sample": sample_dir("sf0.001")}
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, path):
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    def compare(name: str, data: str) -> None:
        result_df = get_batch_jobs()[name](spark, data_dirs[data])
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, statement(name), data_dirs[data])

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patcher, ThreadPoolExecutor(4) as pool:
        patcher.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            test: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["messy", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node].result()
