"""Reports over ordered events, stored summaries and the lookup layout, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adwarehouse import tasks
from adwarehouse.operators import marts, subjects, timelines
from adwarehouse.plans import summaries
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.schema import LOG_SCHEMA
from adwarehouse.sources import lookup
from adwarehouse.sources.log import read_log
from tests.conftest import data


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def made_up(spark, events):
    """Log rows of (session, stage, device, source, minute); everything in them is made up."""
    return spark.createDataFrame(
        [(s, stage, device, "1", source, "c", None, None if minute is None else int(minute * 60_000), "20240101") for s, stage, device, source, minute in events], LOG_SCHEMA)


def test_visits_end_after_half_an_hour_without_a_row(spark):
    log = made_up(spark, [("a", "01", "d", "x", 0), ("b", "03", "d", None, 0), ("a", "04", "d", "x", 29.9), ("c", "03", "d", "y", 59.8), ("c", "06", "d", "y", 89.8),
                          ("c", "06", "d", "y", 89.8), ("e", None, "d", "z", 500), ("f", "03", "", "z", 1), ("f", "03", None, "z", 1), ("f", "03", "d", "z", None)])
    found = {(r.started_ct, r.ended_ct, r.sessions, r.entry_sources, r.clicked, r.registered) for r in timelines.device_visits(log).collect()}
    minute = lambda m: int(m * 60_000)
    assert found == {(0, minute(59.8), 3, None, True, False), (minute(89.8), minute(89.8), 1, "y", False, True), (minute(500), minute(500), 1, "z", False, False)}


def plain_credit(rows):
    """Walk each device's events, then solve the walk anew without each source."""
    events = defaultdict(set)
    for r in rows:
        if r.device_num and r.ct is not None:
            if r.delivery_status == "03" and r.sources is not None:
                events[r.device_num].add((r.ct, 0, r.sources))
            elif r.delivery_status == "06" and r.delivery_session is not None:
                events[r.device_num].add((r.ct, 1, ""))
    moves, paths = Counter(), 0
    for own in events.values():
        at = "start"
        for _, ends, source in sorted(own):
            if not ends:
                moves[at, source] += 1
                at = source
            elif at != "start":
                moves[at, "won"] += 1
                at, paths = "start", paths + 1
        if at != "start":
            moves[at, "lost"] += 1
    places = sorted({p for pair in moves for p in pair} - {"won", "lost"})
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n

    def chance(without=None):
        a, b = np.eye(len(places)), np.zeros(len(places))
        for (x, y), n in moves.items():
            if x != without:
                if y == "won":
                    b[places.index(x)] = n / total[x]
                elif y != "lost":
                    a[places.index(x), places.index(y)] -= n / total[x]
        return np.linalg.solve(a, b)[places.index("start")]
    effect = {p: 1 - chance(p) / chance() for p in places if p != "start"}
    return {p: (e, e / sum(effect.values()) * paths) for p, e in effect.items()}, paths


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_removal_credit_matches_walks_without_each_source(spark, sample):
    log = read_log(spark, data(f"{sample}/delivery_log.parquet"))
    expected, paths = plain_credit(log.collect())
    found = {r.sources: (r.removal_effect, r.credit) for r in timelines.source_removal_credit(log).collect()}
    assert found.keys() == expected.keys() and all(found[s] == pytest.approx(expected[s], abs=1e-9) for s in found)
    assert sum(credit for _, credit in found.values()) == pytest.approx(paths) and paths > 0
    assert timelines.source_removal_credit(log.where("delivery_status <> '06'")).count() == 0


def test_waiting_times_count_sessions_that_never_register(spark):
    log = made_up(spark, [("a", "01", "d", "x", 0), ("a", "06", "d", "x", 10), ("b", "01", "d", "x", 0), ("c", "01", "d", "x", 95), ("d", "01", "d", "x", 0),
                          ("d", "06", "d", "x", 50), ("e", "01", "d", "x", 90), ("e", "06", "d", "x", 80), ("z", "00", "d", "x", 100)])
    assert [tuple(r) for r in timelines.time_to_registration(log).orderBy("minutes").collect()] == [
        ("x", 10, 4, 1, 0.75), ("x", 50, 2, 1, 0.375)]


def test_marts_follow_redeliveries_and_keep_untouched_days(spark, scratch_dir):
    log, redo = (read_log(spark, data(f"sf0.001/{name}.parquet")) for name in ("delivery_log", "delivery_log_redo"))
    wh = Warehouse(spark, "corrected_marts", f"{scratch_dir}/corrected")
    summaries.build_counted_marts(wh, log, 2026)
    files = lambda: {f for f in wh.read("customer_cube").inputFiles()}
    first = files()
    days = sorted(r[0] for r in redo.select("bdp_day").distinct().collect())
    assert summaries.correct_marts(wh, redo, 2026) == days
    assert {f for f in first if not any(day in f for day in days)} <= files()
    now = log.where(~F.col("bdp_day").isin(days)).unionByName(redo)
    restored = log.where(F.col("bdp_day") == days[1])
    assert summaries.correct_marts(wh, restored, 2026) == [days[1]]
    now = subjects.dw_customer(now.where(F.col("bdp_day") != days[1]).unionByName(restored), 2026)
    assert rows_of(wh.read("customer_sources")) == rows_of(marts.dm_customer_sources(now))
    assert rows_of(wh.read("customer_cube")) == rows_of(marts.dm_customer_cube(now))
    last = files()
    assert summaries.correct_marts(wh, restored, 2026) == [] and files() == last


def test_reach_days_are_added_in_order(spark, scratch_dir):
    log = read_log(spark, data("sf0.001/delivery_log.parquet"))
    wh = Warehouse(spark, "reach", f"{scratch_dir}/reach")
    summaries.add_reach_days(wh, log.where("bdp_day < '20260310'"))
    early = set(wh.read("reach_steps").inputFiles())
    summaries.add_reach_days(wh, log.where("bdp_day between '20260310' and '20260312'"))
    assert early <= set(wh.read("reach_steps").inputFiles())
    with pytest.raises(ValueError):
        summaries.add_reach_days(wh, log.where("bdp_day = '20260305'"))
    found = {r.sources: r.devices for r in summaries.reach_by_period(wh.read("reach_steps"), ["20260303", "20260309", "20260311", "20260330"])
             .where("first_day = '20260309' and last_day = '20260330'").collect()}
    rows = log.where("delivery_status = '01' and bdp_day >= '20260309' and bdp_day <= '20260312'")
    assert found == {r[0]: r[1] for r in rows.groupBy("sources").agg(F.count_distinct("device_num")).where("count(DISTINCT device_num) > 0").collect()}


def test_a_long_log_is_cut_by_many_tasks_into_more_files(spark, scratch_dir):
    log = spark.range(20_000).selectExpr("concat('d', id % 900) AS device_num", "id * 1000 AS ct")
    cut = lookup.in_strips(log, 8).groupBy("strip", F.spark_partition_id()).count().collect()
    assert {r.strip for r in cut} == set(range(8)) and max(r["count"] for r in cut) < 0.05 * 20_000
    lookup.write_for_lookups(log, f"{scratch_dir}/short", files=4)
    lookup.write_for_lookups(log, f"{scratch_dir}/long", files=4, file_rows=500)
    short, long = ([r.rows for r in lookup.file_bounds(spark, f"{scratch_dir}/{name}").collect()] for name in ("short", "long"))
    assert sum(short) == sum(long) == 20_000
    assert len(short) < 20 and len(long) >= 40 and max(long) < 1500


def test_lookups_open_few_files_and_find_every_row(spark, scratch_dir):
    log = read_log(spark, data("sf0.01/delivery_log.parquet"))
    folder = f"{scratch_dir}/by_device_and_time"
    lookup.write_for_lookups(log, folder)
    assert rows_of(spark.read.parquet(folder).select(*log.columns)) == rows_of(log)
    bounds = lookup.file_bounds(spark, folder).persist()
    files = bounds.collect()
    assert len(files) >= 64 and max(f.rows for f in files) <= 0.05 * log.count()
    costs = defaultdict(dict)
    for r in lookup.lookup_costs(spark, folder, bounds).collect():
        costs[r.kind][r.value] = (r.rows, r.files_read)
    known = lambda low, value, high: low is not None and low <= value <= high
    assert costs["device"] == {v: (n, sum(known(f.first_device, v, f.last_device) for f in files)) for v, n in log.where("device_num is not null").groupBy("device_num").count().collect()}
    assert costs["hour"] == {str(v): (n, sum(known(f.first_hour, v, f.last_hour) for f in files)) for v, n in log.where("ct is not null").groupBy(F.floor(F.col("ct") / 3_600_000)).count().collect()}
    for own in costs.values():
        assert sum(read for _, read in own.values()) / len(own) < 0.2 * len(files)
    device, hour = log.where("device_num is not null and ct is not null").select("device_num", F.floor(F.col("ct") / 3_600_000)).first()
    found = lookup.look_up(spark, bounds, device, hour)
    assert len(found.inputFiles()) <= 3
    assert found.count() == log.where((F.col("device_num") == device) & (F.floor(F.col("ct") / 3_600_000) == hour)).count() > 0
    assert lookup.look_up(spark, bounds, "~") is None


def test_listed_mart_changes_are_those_of_the_days_that_stay_changed(spark):
    found = tasks.redelivery_mart_changes(spark, data("sf0.001")).collect()
    assert {r.bdp_day for r in found} <= {"20260308", "20260323"} and found
    assert all((r.old_user_count, r.old_total_count) != (r.new_user_count, r.new_total_count) for r in found)
