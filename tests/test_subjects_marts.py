"""Subjects and marts on the hand-built log, plus mart invariants on the samples."""

from __future__ import annotations

from adwarehouse.operators import marts, subjects
from adwarehouse.schema import CUBE_MART_COLUMNS, CUSTOMER_COLUMNS, SOURCE_MART_COLUMNS
from adwarehouse.sources.log import read_log
from tests.conftest import data
from tests.logdata import EXPECTED_CUBE_MART, EXPECTED_SOURCE_MART, small_log


def test_subject_row_counts(spark):
    log = small_log(spark)
    customer = subjects.dw_customer(log, 2024)
    assert customer.columns == CUSTOMER_COLUMNS
    assert customer.count() == 6
    assert subjects.dw_exposure(log).count() == 2
    assert subjects.dw_click(log).count() == 1
    reg = subjects.dw_register(log).collect()
    assert sorted((r.user_id or "") for r in reg) == ["", "u1"]
    assert reg[0].asDict().keys().__iter__().__next__() == "user_id"


def test_source_mart(spark):
    customer = subjects.dw_customer(small_log(spark), 2024)
    out = marts.dm_customer_sources(customer)
    assert out.columns == SOURCE_MART_COLUMNS
    assert {tuple(r) for r in out.collect()} == EXPECTED_SOURCE_MART


def test_demographic_mart(spark):
    customer = subjects.dw_customer(small_log(spark), 2024)
    out = marts.dm_customer_cube(customer)
    assert out.columns == CUBE_MART_COLUMNS
    assert {tuple(r) for r in out.collect()} == EXPECTED_CUBE_MART


def test_marts_from_one_cached_read_match_direct(spark):
    customer = subjects.dw_customer(read_log(spark, data("sf0.001/delivery_log.parquet")), 2026)
    with marts.CustomerMarts(customer) as m:
        a = {tuple(r) for r in m.sources.collect()}
        b = {tuple(r) for r in m.cube.collect()}
    assert a == {tuple(r) for r in marts.dm_customer_sources(customer).collect()}
    assert b == {tuple(r) for r in marts.dm_customer_cube(customer).collect()}


def test_range_run_equals_union_of_single_days(spark):
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    whole = {tuple(r) for r in marts.dm_customer_sources(subjects.dw_customer(log, 2026)).collect()}
    days = sorted(r[0] for r in log.select("bdp_day").distinct().collect())
    parts = set()
    for d in days:
        parts |= {tuple(r) for r in marts.dm_customer_sources(
            subjects.dw_customer(log, 2026, d, d)).collect()}
    assert whole == parts


def test_rollup_totals_match_marts(spark):
    customer = subjects.dw_customer(small_log(spark), 2024)
    roll = marts.dm_customer_rollup(customer)
    finest = {tuple(r[:6]) + tuple(r[7:]) for r in roll.where("grouping_id = 0").collect()}
    assert finest == EXPECTED_CUBE_MART
    by_source = roll.where("grouping_id = 7").select(
        "sources", "channels", "device_type", "user_count", "total_count", "bdp_day")
    assert {tuple(r) for r in by_source.collect()} == EXPECTED_SOURCE_MART
    day_total = roll.where("grouping_id = 63").select("bdp_day", "user_count", "total_count")
    assert {tuple(r) for r in day_total.collect()} == {("20240101", 2, 4), ("20240102", 1, 1)}
