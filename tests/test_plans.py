"""Tests for the monthly run's physical plans and checkpoint directory requirements."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from earnmark.plans.monthly import monthly_payout_run
from earnmark.runtime import get_shared_folder
from tests.helpers import configured


@pytest.fixture(scope="module")
def plans(spark, worked) -> str:
    """Return the physical plans of every DataFrame that a monthly run checkpoints or writes."""
    captured_plans = []

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            execution = get_df(self)._jdf.queryExecution()
            captured_plans.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_capture(DataFrame.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "save",
            with_plan_capture(DataFrameWriter.save, lambda w: w._df),
        )
        with configured(spark, {"spark.sql.maxPlanStringLength": "10m"}):
            monthly_payout_run(spark, worked)
    return "\n".join(captured_plans)


def test_run_uses_only_equi_joins_and_no_python_udfs(plans):
    assert not re.search(r"EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plans)


def test_payments_are_scanned_once_with_predicate_pushdown_and_column_pruning(plans):
    (scan,) = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*deleted_at.*)", plans)
    assert "GreaterThanOrEqual(created_at,2026-02-01T00:00)" in scan[0]
    assert re.findall(r"(\w+):", scan[1]) == [
        "charge_id",
        "amount",
        "created_at",
        "deleted_at",
    ]


@pytest.mark.parametrize(
    "column", ["to_role_id", "item_type_id", "attr_key", "currency"]
)
def test_growing_tables_are_not_rescanned_per_report(plans, column):
    # The rules table is scanned twice: once for aggregation and once for validation.
    scans = re.findall(rf"ReadSchema: .*\b{column}:", plans)
    assert len(scans) == (2 if column == "to_role_id" else 1)


def test_standard_ledger_is_built_once(plans):
    assert (
        len(re.findall(r"Arguments: .*sample_id.*row_number\(\), 1, Final", plans)) == 1
    )


def test_every_window_applies_group_limit_before_shuffle(plans):
    windows = re.findall(r"^\(\d+\) Window$", plans, re.MULTILINE)
    assert windows and len(re.findall(r"row_number\(\), \d+, Partial", plans)) == len(
        windows
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
