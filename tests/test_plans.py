"""Plan shape: filters reach the scan, unused columns are not read, no Python in hot paths."""

from __future__ import annotations

from adwarehouse import tasks
from adwarehouse.operators import marts, subjects
from adwarehouse.sources.log import read_log
from tests.conftest import data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_filter_pushed_and_payload_pruned(spark):
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    plan = _plan(marts.dm_customer_sources(subjects.dw_customer(log)))
    assert "PushedFilters: [IsNotNull(delivery_status), EqualTo(delivery_status,01)]" in plan
    assert "exts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_day_range_is_a_partition_filter(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    read_log(spark, data("sf0.001/delivery_log.parquet")).write.partitionBy("bdp_day").parquet(path)
    log = read_log(spark, path)
    plan = _plan(subjects.dw_click(log, "20260305", "20260310"))
    assert "PartitionFilters: [isnotnull(bdp_day" in plan and "20260305" in plan


def test_no_python_udf_in_core_queries(spark):
    folder = data("sf0.001")
    for fn in (tasks.dw_customer, tasks.dm_customer_sources, tasks.dm_customer_cube, tasks.dm_customer_rollup,
               tasks.stage_funnel_daily, tasks.session_summary, tasks.sql_age_band):
        plan = _plan(fn(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_rollup_shuffles_no_counts_by_area(spark):
    plan = _plan(tasks.dm_customer_rollup(spark, data("sf0.001")))
    counts = [line for line in plan.split("\n") if "Exchange" in line and "grouping_id" in line]
    assert counts and not any("area_code" in line for line in counts)
