"""Plan shape: filters and pruning reach the scan, no Python UDF outside the CSV tokenizer, no
nested-loop or cartesian joins, and the latest-run filter does not shuffle the facts."""

import datetime as dt

import pytest

from desklake.operators import history
from desklake.plans import monitoring, physical, pnl, risk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [risk.exposure_monthly, risk.hub_mirror, risk.override_lookup, pnl.pnl_bench_approvals,
                                pnl.pnl_by_deal, physical.unit_rules, physical.global_freshness,
                                monitoring.restatement_report])
def test_no_udf_or_nested_loop(spark, data_dir, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.01"))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]:
        assert bad not in plan, bad


def test_latest_run_keeps_facts_in_place(spark, data_dir):
    plan = _plan(pnl.latest_run(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_window_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(pnl.date_window(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(reval_date), GreaterThanOrEqual(reval_date" in plan
    assert "ReadSchema: struct<run_datetime:timestamp,reval_date:date,portfolio:string,dtd_usd:double>" in plan


@pytest.mark.parametrize("n", [1, 2, 12])
def test_views_read_only_the_newest_partitions(spark, tmp_path, n):
    path = str(tmp_path / "history")
    rows = [(dt.date(2023, 1, day), day * 10 + i) for day in range(1, 8) for i in range(day)] + [(None, 0)]
    history.write_partitions(spark.createDataFrame(rows, "valuation_date date, v int"), path, ["valuation_date"])
    view = history.newest_dates(spark, path, n, "valuation_date")
    dates = sorted({d for d, _ in rows if d})[-n:]
    assert sorted(r.v for r in view.collect()) == sorted(v for d, v in rows if d in dates)
    assert {f.split("valuation_date=")[1][:10] for f in view.inputFiles()} >= {str(d) for d in dates}
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
