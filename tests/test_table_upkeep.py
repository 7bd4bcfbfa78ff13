"""Jobs that change stored tables, on small made-up logs, and the reach forecast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adwarehouse import tasks
from adwarehouse.operators import attribution, behaviour, subjects
from adwarehouse.plans import jobs, maintenance, summaries
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.schema import LOG_SCHEMA
from adwarehouse.sources import tables
from tests.conftest import data
from tests.logdata import ROWS, small_log


def customer(device, kind, ct, day, exts=None):
    return (f"s{ct}", "01", device, kind, "srcA", "ch1", exts, ct, day)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def merge(wh, spark, log):
    return maintenance.merge_device_history(wh, maintenance.customer_rows_with_payload(small_log(spark, log), 2024))


def test_history_closes_versions_whatever_the_order_of_days(spark):
    first = [customer("d1", "1", 1, "20240101"), customer("d1", "1", 2, "20240102")]
    last = [customer("d1", "1", 5, "20240105")]
    between = [customer("d1", "1", 3, "20240103"), customer("d1", "2", 4, "20240103")]
    wh = tasks.new_warehouse(spark)
    merge(wh, spark, first + last)
    for log in (between, first, between):
        out = merge(wh, spark, log)
    versions = rows(out.select("device_type", "valid_from", "valid_to", "days"))
    assert versions == [("1", "20240101", "20240103", 2), ("1", "20240105", None, 1), ("2", "20240103", "20240105", 1)]


def test_failed_rewrite_leaves_the_table_as_it_was(spark):
    wh = tasks.new_warehouse(spark)
    log = small_log(spark, [customer("d1", "1", 1, "20240101")])
    before = rows(maintenance.build_device_profiles(wh, log, 2024))
    broken = wh.spark.table(wh.name("device_profile")).drop("version").withColumn("device_num", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        tables.write_version(broken, wh.name("device_profile"))
    assert rows(maintenance.device_profiles(wh)) == before
    for _ in range(3):
        maintenance.build_device_profiles(wh, log, 2024)
    assert rows(maintenance.device_profiles(wh)) == before
    assert spark.sql(f"SHOW PARTITIONS {wh.name('device_profile')}").count() == 2


def test_erased_devices_leave_every_table(spark):
    log = small_log(spark, [
        customer("Gone", "1", 1, "20240101"), customer("stays", "1", 2, "20240101"), customer("stays", "1", 2, "20240101"),
        customer(" gone\t", "1", 3, "20240102"), customer(None, "1", 4, "20240103"), customer(" ", "1", 5, "20240103")])
    wh = tasks.new_warehouse(spark)
    maintenance.load_raw_log(wh, log)
    jobs.daily_warehouse_run(wh, wh.read("raw_log"), "20240101", "20240104", 2024)
    untouched = rows(maintenance.erase_devices(wh, ["unknown", "", " "]))
    assert len(untouched) == 3
    for _ in range(2):
        mart = maintenance.erase_devices(wh, ["GONE"])
        assert rows(mart.select("user_count", "total_count", "bdp_day")) == [(1, 1, "20240103"), (1, 2, "20240101")]
        for key in ("raw_log", "customer"):
            assert rows(wh.read(key).select("device_num")) == [(" ",), ("stays",), ("stays",), (None,)]


def test_repair_quarantines_rows_as_delivered(spark):
    log = [("s1", " 3", " D1", "1", "SrcA ", "ch1", None, 1, "20240101"), ("s1", "03", "d1", "1", "srca", "ch1", None, 1, "20240101"),
           ("s2", "9 ", "D2", "1", " ", "ch1", None, 2, "20240101"), ("s3", "4", " ", "1", None, "ch1", None, 3, "20240101")]
    wh = tasks.new_warehouse(spark)
    for _ in range(2):
        out = maintenance.repair_raw_log(wh, small_log(spark, log))
    assert rows(out.select("delivery_status", "device_num", "sources")) == [("03", "d1", "srca"), ("04", None, None)]
    assert rows(wh.read("repair_quarantine")) == [log[2]]
    once = rows(out)
    assert rows(maintenance.repair_raw_log(wh, small_log(spark, once))) == once


def test_forecast_beats_last_week_and_ignores_the_future(spark):
    log = tasks.delivery_log(spark, data("sf0.1"))
    out = attribution.source_reach_forecast(log, "20260324").toPandas().set_index(["sources", "bdp_day"])
    week_before = attribution.source_reach_forecast(log, "20260317").toPandas()
    week_before["bdp_day"] = (week_before["bdp_day"].astype(int) + 7).astype(str)
    naive = week_before.set_index(["sources", "bdp_day"])["actual"].reindex(out.index).fillna(0)
    assert (out["forecast"] - out["actual"]).abs().sum() <= 0.8 * (naive - out["actual"]).abs().sum()
    past = attribution.source_reach_forecast(log.where("bdp_day <= '20260324'"), "20260324").toPandas().set_index(["sources", "bdp_day"])
    assert (past["forecast"] - out["forecast"]).abs().max() < 1e-9


def test_erased_devices_leave_profiles_history_quarantine_and_summaries_too(spark, scratch_dir):
    # Made-up rows; one with an unknown stage code goes to quarantine.
    log = small_log(spark, ROWS + [("s9", "99", "d1", "1", "srcA", "ch1", None, 1, "20240101")])
    wh = Warehouse(spark, "erased_everywhere", f"{scratch_dir}/erased")
    maintenance.load_raw_log(wh, log)
    jobs.daily_warehouse_run(wh, log, "20240101", "20240103", 2024)
    rows = maintenance.customer_rows_with_payload(log, 2024)
    for _ in range(2):  # two versions are kept
        maintenance.merge_device_profiles(wh, rows)
        maintenance.merge_device_history(wh, rows)
    maintenance.dedup_raw_log(wh, log)
    maintenance.store_device_visits(wh, log)
    summaries.build_counted_marts(wh, log, 2024)
    with_devices = [t.name for t in spark.catalog.listTables(wh.database) if "device_num" in spark.table(wh.name(t.name)).columns]
    held = lambda: {name for name in with_devices if spark.table(wh.name(name)).where("device_num = 'd1'").count()}
    assert held() == set(with_devices) and len(held()) >= 11
    others = {name: spark.table(wh.name(name)).where("device_num = 'd2'").count() > 0 for name in with_devices}
    maintenance.erase_devices(wh, [" D1 "])
    assert held() == set()
    assert others == {name: spark.table(wh.name(name)).where("device_num = 'd2'").count() > 0 for name in with_devices}


def test_a_day_that_has_no_rows_any_more_is_cleared_when_asked_for(spark, scratch_dir):
    wh, log = Warehouse(spark, "cleared_days", f"{scratch_dir}/cleared"), small_log(spark)
    less = log.where("bdp_day <> '20240102'")
    maintenance.dedup_raw_log(wh, log)
    written = maintenance.dedup_raw_log(wh, less, days=["20240102"])
    assert written.count() == 0 and {r.copies for r in wh.read("raw_log_dedup").collect()} == {1, 2}
    assert {r[0] for r in wh.read("raw_log_dedup").select("bdp_day").distinct().collect()} == {"20240101"}
    maintenance.store_daily_sketches(wh, log)
    maintenance.store_daily_sketches(wh, less, ["20240102"])
    assert {r[0] for r in wh.read("reach_sketches").select("bdp_day").distinct().collect()} == {"20240101"}


def test_a_subject_of_any_stage_is_written_with_the_keys_asked_for(spark, scratch_dir):
    wh = Warehouse(spark, "generic", f"{scratch_dir}/generic")
    out = jobs.generic_subject_job(wh, small_log(spark), "reg", "06", ["user_register", "aid"], "20240101", "20240103")
    assert sorted((r.delivery_session, r.user_register, r.aid) for r in out.collect()) == [("s1", "u1", None), ("s3", None, None)]


def test_busy_devices_score_as_automated_and_segments_part_them(spark):
    # Made-up log: one device with very many rows, ID texts and instant clicks among ordinary ones.
    row = lambda session, stage, device, ct, exts=None: (session, stage, device, "1", "a", "c", exts, ct, f"202401{ct % 9 + 10}")
    rows = []
    for k in range(40):
        rows += [row(f"s{k}", "01", f"d{k}", k, '{"idcard":"1"}'), row(f"s{k}", "03", f"d{k}", 1000 * k), row(f"s{k}", "04", f"d{k}", 1000 * k + 30_000)]
    for k in range(400):
        rows += [row(f"b{k}", "01", "bot", k, f'{{"idcard":"{k}"}}'), row(f"b{k}", "03", "bot", 1000 * k), row(f"b{k}", "04", "bot", 1000 * k + 5)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    scores = {r.device_num: r.score for r in behaviour.fraud_device_scoring(log).collect()}
    assert len(scores) == 41 and all(0 <= s <= 1 for s in scores.values())
    assert scores["bot"] > 0.99 > 0.6 > max(s for d, s in scores.items() if d != "bot")
    segments = {r.device_num: r.segment for r in behaviour.device_segments(behaviour.device_features(log, subjects.dw_customer(log, 2024)), k=2).collect()}
    assert len(segments) == 41 and [d for d in segments if segments[d] == segments["bot"]] == ["bot"]


def test_segments_compute_the_features_of_a_device_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(rows):
        seen.add(1)
        return rows

    features = spark.range(1, 41).selectExpr(
        "concat('d', id) AS device_num", "id AS rows", "id % 5 + 1 AS days", "id % 7 + 1 AS sessions", "id % 3 AS clicks", "0L AS registrations",
        "id % 3 / 4 AS click_rate", "0D AS register_rate", "20D + id AS mean_age", "id % 2 / 1 AS gender_share")
    features = features.withColumn("rows", F.udf(noted, "bigint").asNondeterministic()("rows")).repartition(3)
    assert len(behaviour.device_segments(features, k=2).collect()) == 40
    assert seen.value == 40


def test_listed_devices_match_but_for_ascii_case_and_white_space(spark):
    ids = ["k1", " K1\t", "K1\r\n", "\u212a1", "k1\u0085", "k 1", "k12", "", " ", None, "\u00c4", "\u00e4"]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(ids)], "i int, device_num string")
    found = rows.where(maintenance.is_device_among(["K1 ", "", " ", "\u00c4"])).collect()
    assert sorted(r.i for r in found) == [0, 1, 2, 10]
    assert rows.where(maintenance.is_device_among([])).isEmpty()


def test_erasure_leaves_rows_in_the_tasks_that_read_them(spark, scratch_dir):
    wh = Warehouse(spark, "erased_in_place", f"{scratch_dir}/erased_in_place")
    name = wh.table("raw_log")
    log = small_log(spark).where("bdp_day = '20240101'")
    log.repartition(3).write.insertInto(name, overwrite=True)
    tables.overwrite_days(spark.table(name).where("device_num is null or device_num <> 'd2'"), name, ["20240101"], spread=False)
    assert len(spark.table(name).inputFiles()) > 1
    assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, log.where("device_num is null or device_num <> 'd2'").collect()))
