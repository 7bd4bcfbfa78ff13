"""Jobs that write tables: day replacement, clearing, column placement, reruns, restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adwarehouse.operators import subjects
from adwarehouse.plans import jobs, maintenance
from adwarehouse.plans.warehouse import SUBJECT_TABLES, Warehouse
from adwarehouse.sources import tables
from adwarehouse.sources.log import read_log
from tests.conftest import data
from tests.logdata import ROWS, small_log


def _wh(spark, scratch_dir, name):
    return Warehouse(spark, database=name, root=f"{scratch_dir}/{name}")


def _customer(wh):
    return Counter(tuple(r) for r in wh.read("customer").collect())


def test_rerun_changes_nothing(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "rerun")
    log = small_log(spark)
    jobs.customer_subject_job(wh, log, "20240101", "20240103", 2024)
    first = _customer(wh)
    assert len(first) == 6
    jobs.customer_subject_job(wh, log, "20240101", "20240103", 2024)
    assert _customer(wh) == first


def test_rerun_one_day_with_changed_input_keeps_other_days(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "oneday")
    jobs.customer_subject_job(wh, small_log(spark), "20240101", "20240103", 2024)
    changed = [r if r[8] != "20240102" else (r[0], r[1], "d9") + r[3:] for r in ROWS]
    jobs.customer_subject_job(wh, small_log(spark, changed), "20240102", "20240102", 2024)
    rows = wh.read("customer").collect()
    assert sum(r.bdp_day == "20240101" for r in rows) == 5
    assert [r.device_num for r in rows if r.bdp_day == "20240102"] == ["d9"]


def test_day_without_rows_is_cleared(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "cleared")
    jobs.customer_subject_job(wh, small_log(spark), "20240101", "20240103", 2024)
    no_day2 = [r for r in ROWS if not (r[8] == "20240102" and r[1] == "01")]
    jobs.customer_subject_job(wh, small_log(spark, no_day2), "20240102", "20240102", 2024)
    days = [r.bdp_day for r in wh.read("customer").collect()]
    assert days.count("20240102") == 0 and days.count("20240101") == 5


def test_columns_are_placed_by_name(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "byname")
    name = wh.table("click")
    df = spark.createDataFrame(
        [("20240101", 9, "ch1", "srcA", "1", "d1", "04", "s1")],
        "bdp_day string, ct long, channels string, sources string, device_type string, "
        "device_num string, delivery_status string, delivery_session string")
    tables.overwrite_days(df, name)
    r = wh.read("click").first()
    assert (r.delivery_session, r.device_num, r.channels, r.ct) == ("s1", "d1", "ch1", 9)


def test_append_adds_rows(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "append")
    log = small_log(spark)
    jobs.customer_subject_job(wh, log, "20240101", "20240103", 2024)
    again = jobs.build_subject(log, "customer", jobs.DaySet("20240102", "20240102"), 2024)
    tables.append_rows(again, wh.table("customer"))
    assert wh.read("customer").count() == 7


def test_missing_source_raises_and_leaves_tables(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "missing")
    jobs.customer_subject_job(wh, small_log(spark), "20240101", "20240103", 2024)
    before = _customer(wh)
    with pytest.raises(Exception):
        missing = read_log(spark, f"{scratch_dir}/no_such_table")
        jobs.daily_warehouse_run(wh, missing, "20240101", "20240103", 2024)
    assert _customer(wh) == before


def test_invalid_bounds_fail_before_reading(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "bounds")
    with pytest.raises(ValueError):
        jobs.customer_subject_job(wh, small_log(spark), "20190230", "20190301", 2024)


def test_warehouse_run_marts_follow_stored_customer_table(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "run")
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    out = jobs.daily_warehouse_run(wh, log, "20260302", "20260401", 2026)
    from adwarehouse.operators import marts, subjects
    expected = {tuple(r) for r in marts.dm_customer_sources(subjects.dw_customer(log, 2026)).collect()}
    assert {tuple(r) for r in out.collect()} == expected
    again = jobs.daily_warehouse_run(wh, log, "20260302", "20260401", 2026)
    assert {tuple(r) for r in again.collect()} == expected
    for key in ["customer", "exposure", "click", "register", "customer_cube"]:
        assert wh.read(key).count() > 0


def test_one_pass_writes_every_subject_as_its_own_job_does(spark, scratch_dir):
    log = read_log(spark, data("odd/delivery_log.parquet"))
    plan = subjects.all_subjects(log, 2026)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    wh, single = _wh(spark, scratch_dir, "together"), _wh(spark, scratch_dir, "single")
    jobs.backfill_subjects(wh, log, "20260302", "20260401", 2026)
    for key in SUBJECT_TABLES:
        jobs.subject_job(single, log, key, "20260302", "20260401", 2026)
        rows = [Counter(tuple(r) for r in w.read(key).collect()) for w in (wh, single)]
        assert rows[0] == rows[1] and rows[0]
    # A day whose log has no clicks any more loses them, and only them.
    jobs.backfill_subjects(wh, log.where("delivery_status <> '04'"), "20260305", "20260305", 2026)
    left = lambda w, key: w.read(key).where("bdp_day = '20260305'").count()
    assert left(wh, "click") == 0 < left(single, "click") and left(wh, "exposure") == left(single, "exposure")
    assert wh.read("click").count() == single.read("click").count() - left(single, "click")
    # A new application finds the days in the folder.
    spark.sql("DROP TABLE together.click")
    assert _wh(spark, scratch_dir, "together").read("click").count() == wh.read("click").count() > 0


def test_backfill_counts_rows_per_day_and_subject(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "backfill")
    out = {(r.bdp_day, r.subject): r.rows for r in
           jobs.backfill_subjects(wh, small_log(spark), "20240101", "20240103", 2024).collect()}
    assert out == {("20240101", "customer"): 5, ("20240102", "customer"): 1,
                   ("20240101", "exposure"): 2, ("20240101", "click"): 1, ("20240101", "register"): 2}


def test_restart_after_half_written_day(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "restart")
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    days = sorted(r[0] for r in log.select("bdp_day").distinct().collect())
    jobs.daily_warehouse_run(wh, log, days=days[:10], as_of_year=2026)
    from adwarehouse.operators import subjects
    half = subjects.dw_customer(log.where(F.col("bdp_day") == days[10]), 2026).limit(3)
    tables.append_rows(half, wh.table("customer"))
    jobs.daily_warehouse_run(wh, log, days=days, as_of_year=2026, resume=True)
    expected = Counter(tuple(r) for r in subjects.dw_customer(log, 2026).collect())
    assert _customer(wh) == expected


def test_redelivery_replaces_only_its_days(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "redo")
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    redo = read_log(spark, data("sf0.001/delivery_log_redo.parquet"))
    maintenance.load_raw_log(wh, log)
    days = sorted(r[0] for r in log.select("bdp_day").distinct().collect())
    jobs.daily_warehouse_run(wh, wh.read("raw_log"), days=days, as_of_year=2026)
    out = maintenance.restate_redelivered_days(wh, redo, 2026)
    redo_days = [r[0] for r in redo.select("bdp_day").distinct().collect()]
    effective = log.where(~F.col("bdp_day").isin(redo_days)).unionByName(redo)
    from adwarehouse.operators import marts, subjects
    expected = {tuple(r) for r in marts.dm_customer_sources(subjects.dw_customer(effective, 2026)).collect()}
    assert {tuple(r) for r in out.collect()} == expected
    again = maintenance.restate_redelivered_days(wh, redo, 2026)
    assert {tuple(r) for r in again.collect()} == expected


def test_load_validate_quarantines(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "load")
    rows = ROWS + [("s9", " 03", "d1", "1", "srcA", "ch1", None, 1, "20240101"),
                   ("s9", "03", "d1", "1", "srcA", "ch1", None, 1, "2024013x"),
                   ("s9", None, "d1", "1", "srcA", "ch1", None, 1, "20240230")]
    out = {(r.bdp_day, r.reason): (r.rejected, r.loaded) for r in
           maintenance.load_raw_log(wh, small_log(spark, rows)).collect()}
    assert out[("20240101", "stage")] == (2, 13)
    assert out[("2024013x", "day")] == (1, 0)
    assert out[("20240230", "stage")] == (1, 0)
    assert wh.read("raw_log").count() + wh.read("quarantine").count() == len(rows)


def test_device_profile_merge_is_idempotent_and_order_free(spark, scratch_dir):
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    rows = maintenance.customer_rows_with_payload(log, 2026)
    days = sorted(r[0] for r in rows.select("bdp_day").distinct().collect())
    a = _wh(spark, scratch_dir, "prof_a")
    for d in days:
        maintenance.merge_device_profiles(a, rows.where(F.col("bdp_day") == d))
    b = _wh(spark, scratch_dir, "prof_b")
    for d in reversed(days):
        maintenance.merge_device_profiles(b, rows.where(F.col("bdp_day") == d))
    maintenance.merge_device_profiles(b, rows.where(F.col("bdp_day") == days[3]))
    pa = sorted((tuple(r) for r in maintenance.device_profiles(a).collect()), key=lambda r: r[0])
    pb = sorted((tuple(r) for r in maintenance.device_profiles(b).collect()), key=lambda r: r[0])
    assert pa == pb
    one = sorted(r.device_num for r in rows.where("device_num IS NOT NULL AND device_num <> ''")
                 .select("device_num").distinct().collect())
    assert [r[0] for r in pa] == one


def test_files_per_day_stay_few(spark, scratch_dir):
    import os
    from adwarehouse.operators import marts, subjects
    src = read_log(spark, data("sf0.001/delivery_log.parquet"))
    path = f"{scratch_dir}/log_by_day"
    src.write.partitionBy("bdp_day").parquet(path)
    log = read_log(spark, path)
    wh = _wh(spark, scratch_dir, "byday")
    out = jobs.daily_warehouse_run(wh, log, "20260302", "20260401", 2026)
    expected = {tuple(r) for r in marts.dm_customer_sources(subjects.dw_customer(src, 2026)).collect()}
    assert {tuple(r) for r in out.collect()} == expected
    for key in ("customer", "exposure", "click", "register"):
        rows = wh.read(key)
        folders = [os.path.dirname(f) for f in rows.inputFiles()]
        assert len(folders) == len(set(folders)) == rows.select("bdp_day").distinct().count() > 0


def test_resume_keeps_what_an_unfinished_run_wrote_and_rebuilds_after_a_finished_one(spark, scratch_dir):
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    days = ["20260302", "20260303"]
    wh = _wh(spark, scratch_dir, "resume")
    # The run stops after the customer table: going on must not touch that table again.
    jobs.write_subjects(wh, log, jobs.DaySet(days=days), ["customer"], 2026, job=jobs.run_name(2026))
    before = wh.read("customer").count()
    changed = log.where("delivery_status <> '01'")
    jobs.daily_warehouse_run(wh, changed, days=days, as_of_year=2026, resume=True)
    assert wh.read("customer").count() == before > 0
    assert wh.read("click").count() == log.where("delivery_status = '04'").where(F.col("bdp_day").isin(days)).count()
    # That run came to its end, so the next one reads the changed log.
    jobs.daily_warehouse_run(wh, changed, days=days, as_of_year=2026, resume=True)
    assert wh.read("customer").count() == 0


def test_custom_subject_filters_on_a_derived_column_and_keeps_other_days(spark, scratch_dir):
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    wh = _wh(spark, scratch_dir, "custom")
    exprs = ["get_json_object(exts, '$.aid') AS advertiser", "delivery_session", "bdp_day"]
    jobs.custom_subject_job(wh, log, "own", exprs, "true", "20260302", "20260305")
    jobs.custom_subject_job(wh, log, "own", exprs, "advertiser IS NULL", "20260303", "20260303", partitions=2)
    per = lambda df: {r[0]: r[1] for r in df.groupBy("bdp_day").count().collect()}
    rows, without = per(log), per(log.where("get_json_object(exts, '$.aid') IS NULL"))
    assert per(wh.read("own")) == {"20260302": rows["20260302"], "20260303": without["20260303"], "20260304": rows["20260304"]}


def test_loading_a_corrected_day_clears_its_quarantine(spark, scratch_dir):
    from tests.logdata import small_log
    # Made-up rows: an unknown stage code, then the day delivered again with it repaired.
    bad = small_log(spark, [("s", "99", "d", "1", "a", "c", None, 1, "20240101")])
    good = small_log(spark, [("s", "01", "d", "1", "a", "c", None, 1, "20240101")])
    wh = _wh(spark, scratch_dir, "corrected")
    maintenance.load_raw_log(wh, bad)
    maintenance.load_raw_log(wh, good)
    assert (wh.read("quarantine").count(), wh.read("raw_log").count()) == (0, 1)
