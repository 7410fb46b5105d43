"""Plan-shape guards: no Python in any query plan, pruned scans, and
repeated rows collapsed in the map tasks before any shuffle."""

from __future__ import annotations

import pytest

from ledgerlens.plans import churn, demand, reports
from tests.test_models import FEATURE_JOBS
from tests.test_operations import JOBS
from tests.test_reports import ORDERED, UNORDERED

ALL = {**ORDERED, **UNORDERED, **JOBS, **FEATURE_JOBS}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_python_in_plan(spark, sf001, name):
    plan = physical_plan(ALL[name](spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical_plan(reports.monthly_operational_costs_job(spark, sf001))
    assert "ReadSchema: struct<id:bigint,cost_date:date,category:string,amount:decimal(12,2)," \
           "created_at:timestamp_ntz>" in plan
    assert "description" not in plan


def test_repeats_are_collapsed_before_the_shuffle(spark, sf001):
    plan = physical_plan(reports.top_customers_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    line_branch = plan[plan.index("sales_order_items.parquet") - 1500:
                       plan.index("sales_order_items.parquet")]
    assert "Partial" in line_branch


def test_training_frames_are_distributed_jobs(spark, sf001):
    for df in (demand.demand_features_job(spark, sf001), churn.churn_features_job(spark, sf001)):
        assert "LocalTableScan" not in physical_plan(df)
