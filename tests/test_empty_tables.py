"""Every job must run on a new deployment's empty tables and return zeros or no rows."""

import pytest

from earnmark import sqlspec
from earnmark.catalog import JOBS
from earnmark.maintenance.payment_copy import payment_feed_merge
from tests.helpers import assert_equals_sql, run_cases_concurrently, write_tables


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    empty_source = write_tables(tmp_path_factory.mktemp("empty"))

    def check_job(name):
        result_df = JOBS[name](spark, empty_source)
        if sqlspec.has_statement(name):
            assert_equals_sql(result_df, sqlspec.render_statement(name), empty_source)
        else:
            assert result_df.collect() == []

    yield from run_cases_concurrently(
        request, "test_job_runs_on_empty_tables", check_job
    )


def test_empty_change_feed_produces_empty_replica(spark, tmp_path):
    assert payment_feed_merge(spark, str(tmp_path)).collect() == []
