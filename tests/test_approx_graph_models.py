"""Approximate operators against exact counts, graph clusters against a brute force,
and the conversion models against a held-out quality bar."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adwarehouse import tasks
from adwarehouse.operators import approx, graph, marts, models, subjects
from adwarehouse.plans import maintenance
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.sources.log import read_log
from tests.conftest import data
from tests.logdata import small_log


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


def test_approx_source_mart_within_bounds(spark):
    log = read_log(spark, data("sf0.01/delivery_log.parquet"))
    exact = {tuple(r[:3]) + (r[5],): (r[3], r[4]) for r in
             marts.dm_customer_sources(subjects.dw_customer(log)).collect()}
    got = approx.approx_devices_by_source(log).collect()
    assert len(got) == len(exact)
    for r in got:
        users, total = exact[tuple(r[:3]) + (r[5],)]
        assert _within(r.approx_user_count, users) and r.total_count == total


def test_period_reach_from_daily_sketches(spark, scratch_dir):
    log = read_log(spark, data("sf0.01/delivery_log.parquet"))
    wh = Warehouse(spark, "sketch", f"{scratch_dir}/sketch")
    days = sorted(r[0] for r in log.select("bdp_day").distinct().collect())
    maintenance.store_daily_sketches(wh, log, days[:20])
    maintenance.store_daily_sketches(wh, log, days[20:])
    got = {r.sources: r for r in maintenance.period_reach_from_store(wh).collect()}
    cust = log.where((F.col("delivery_status") == "01") & F.col("device_num").isNotNull())
    exact = {r.sources: r.n for r in cust.groupBy("sources").agg(F.count_distinct("device_num").alias("n")).collect()}
    daily = {r.sources: r.s for r in cust.groupBy("sources", "bdp_day").agg(F.count_distinct("device_num").alias("n"))
             .groupBy("sources").agg(F.sum("n").alias("s")).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert _within(got[s].approx_devices, n)
        assert got[s].daily_sum == daily[s] >= n


def test_quantiles_rank_error(spark):
    log = read_log(spark, data("sf0.01/delivery_log.parquet"))
    per = (log.where(F.col("device_num").isNotNull()).groupBy("bdp_day", "device_num").count().toPandas())
    got = {r.bdp_day: r for r in approx.approx_rows_per_device_quantiles(log).collect()}
    for day, g in per.groupby("bdp_day"):
        ns = sorted(g["count"])
        r = got[day]
        assert r.devices == len(ns) and r.max_rows == ns[-1]
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            lo = sum(1 for x in ns if x < v)
            hi = sum(1 for x in ns if x <= v)
            target = q * len(ns)
            assert lo - 0.01 * len(ns) <= target <= hi + 0.01 * len(ns) + 1


def test_heavy_devices_found(spark):
    log = read_log(spark, data("sf0.01/delivery_log.parquet"))
    rows = log.where(F.col("device_num").isNotNull())
    per = rows.groupBy("bdp_day", "device_num").count()
    tot = rows.groupBy("bdp_day").agg(F.count(F.lit(1)).alias("t"))
    shares = {(r.bdp_day, r.device_num): r["count"] / r.t for r in per.join(tot, "bdp_day").collect()}
    got = {(r.bdp_day, r.device_num): r for r in approx.approx_heavy_devices(log).collect()}
    must = {k for k, s in shares.items() if s >= 0.01}
    assert must <= set(got)
    for k, r in got.items():
        assert shares[k] >= 0.005
        assert abs(r.share - shares[k]) <= 0.005


def test_one_heavy_device_among_light_ones(spark):
    # Made-up log: one device with 30% of a day's rows among 200 light ones.
    rows = [("s", "00", "hot", "1", "a", "c", None, 1, "20240101")] * 300
    rows += [("s", "00", f"d{i}", "1", "a", "c", None, 1, "20240101") for i in range(700)]
    log = small_log(spark, rows).repartition(4)
    got = {r.device_num for r in approx.approx_heavy_devices(log, share=0.2).collect()}
    assert got == {"hot"}


def _components_brute_force(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a in links:
        parent[find(("d", d))] = find(("a", a))
    groups = {}
    for d, a in links:
        groups.setdefault(find(("d", d)), (set(), set()))
        groups[find(("d", d))][0].add(d)
        groups[find(("d", d))][1].add(a)
    out = {}
    for devs, accs in groups.values():
        for d in devs:
            out[d] = (min(devs), len(devs), len(accs))
    return out


def test_identity_clusters_match_union_find(spark):
    log = read_log(spark, data("sf0.01/delivery_log.parquet"))
    links = [tuple(r) for r in graph.registration_links(log).collect()]
    expected = _components_brute_force(links)
    got = {r.device_num: (r.cluster_id, r.devices, r.accounts) for r in graph.identity_clusters(log).collect()}
    assert got == expected


def test_identity_clusters_chain(spark):
    # Made-up chain d1-u1-d2-u2-d3 and a separate pair d9-u9.
    links = [("d1", "u1"), ("d2", "u1"), ("d2", "u2"), ("d3", "u2"), ("d9", "u9")]
    rows = [("s", "06", d, "1", "a", "c", f'{{"user_register":"{a}"}}', 1, "20240101") for d, a in links]
    got = {r.device_num: (r.cluster_id, r.devices, r.accounts)
           for r in graph.identity_clusters(small_log(spark, rows)).collect()}
    assert got == {"d1": ("d1", 3, 2), "d2": ("d1", 3, 2), "d3": ("d1", 3, 2), "d9": ("d9", 1, 1)}


def _auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("model", [tasks.click_model, tasks.registration_model])
def test_models_rank_held_out_sessions(spark, model):
    rows = [(r.score, r.label) for r in model(spark, data("sf0.1")).collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in rows)
    assert sum(1 for _, y in rows if y) >= 200 and _auc(rows) >= 0.60


def test_categories_shift_the_odds_and_unknown_ones_do_not(spark):
    # Made-up sessions: half of those from source a convert, none from b.
    row = lambda k, source, day, won: (f"s{k}", day, source, "c", "1", "2", "0", won)
    rows = [row(k, "ab"[k % 2], "20240101", k % 4 == 0) for k in range(400)] + [row(900 + k, s, "20240102", False) for k, s in enumerate("abz")]
    names = ["delivery_session", "first_day", *models.FEATURES]
    examples = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", label boolean")
    found = {r.delivery_session: r.score for r in models.train_and_score(examples, "20240101").collect()}
    assert found["s900"] == pytest.approx(0.5, abs=0.05) and found["s901"] < 0.05 and found["s902"] == pytest.approx(0.25, abs=0.01)
    assert {r.score for r in models.train_and_score(examples, "20230101").collect()} == {0.5}


def test_identity_clusters_long_chain(spark):
    # Made-up chain of 40 devices linked through shared accounts, ids in reverse order.
    n = 40
    links = []
    for i in range(n - 1):
        links += [(f"d{n - i:03d}", f"u{i}"), (f"d{n - i - 1:03d}", f"u{i}")]
    rows = [("s", "06", d, "1", "a", "c", f'{{"user_register":"{a}"}}', 1, "20240101") for d, a in links]
    got = {r.device_num: (r.cluster_id, r.devices, r.accounts)
           for r in graph.identity_clusters(small_log(spark, rows)).collect()}
    assert got == {f"d{i:03d}": ("d001", n, n - 1) for i in range(1, n + 1)}
