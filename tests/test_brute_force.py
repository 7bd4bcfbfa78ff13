"""Queries without DuckDB SQL for their rows, checked against plain Python over the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pandas as pd

from adwarehouse import tasks
from adwarehouse.functions.bands import age_band
from adwarehouse.plans import maintenance
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.sources.log import read_log
from tests.conftest import data


def _strict_object(text):
    """Python's strict reading: one JSON object, no NaN, no trailing text."""
    def no_constants(name):
        raise ValueError(name)
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv, parse_constant=no_constants)
    except (ValueError, TypeError):
        return None
    return pairs if isinstance(pairs, list) else None


def test_payload_key_inventory_matches_python(spark):
    folder = data("sf0.01")
    log = read_log(spark, f"{folder}/delivery_log.parquet").select("delivery_status", "exts").toPandas()
    expected = defaultdict(lambda: [0, 0, 0])
    for status, text in zip(log.delivery_status, log.exts):
        if text is None:
            continue
        pairs = _strict_object(text)
        if pairs is None:
            continue
        first = {}
        for k, v in pairs:
            first.setdefault(k, v)
        for k, v in first.items():
            e = expected[(status, k)]
            e[0] += 1
            e[1] += v is not None
            e[2] += isinstance(v, (dict, list))
    got = {(r.delivery_status, r.key): [r.rows, r.non_null, r.nested]
           for r in tasks.payload_key_inventory(spark, folder).collect()}
    assert got == dict(expected)


def test_payload_quality_readable_matches_python(spark):
    folder = data("sf0.01")
    log = read_log(spark, f"{folder}/delivery_log.parquet").select("exts").toPandas()
    readable = sum(1 for t in log.exts if t is not None and _strict_object(t) is not None)
    got = tasks.payload_quality_report(spark, folder).agg({"readable": "sum"}).first()[0]
    assert got == readable


def test_source_volume_anomalies_match_pandas(spark):
    folder = data("sf0.1")
    cust = tasks.customer_rows(spark, folder).select("bdp_day", "sources", "device_num").toPandas()
    log_days = sorted(r[0] for r in read_log(spark, f"{folder}/delivery_log.parquet")
                      .select("bdp_day").distinct().collect())
    cust = cust[cust.sources.notna()]
    per = cust[cust.device_num.notna()].groupby(["bdp_day", "sources"]).device_num.nunique()
    sources = sorted(cust.sources.unique())
    day_set = set(log_days)
    expected = {}
    for d in log_days:
        t = pd.Timestamp(d)
        window = [(t - pd.Timedelta(days=k)).strftime("%Y%m%d") for k in range(1, 8)]
        if not all(w in day_set for w in window):
            continue
        for s in sources:
            vals = [per.get((w, s), 0) for w in window]
            mean = sum(vals) / 7
            sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / 6)
            cur = per.get((d, s), 0)
            if sd > 0 and abs(cur - mean) > 3 * sd:
                expected[(d, s)] = (cur, round(mean, 9), round(sd, 9))
    got = {(r.bdp_day, r.sources): (r.devices, round(r.mean, 9), round(r.stddev, 9))
           for r in tasks.source_volume_anomalies(spark, folder).collect()}
    assert got == expected


def test_device_profiles_match_direct_computation(spark, scratch_dir):
    folder = data("sf0.001")
    log = read_log(spark, f"{folder}/delivery_log.parquet")
    wh = Warehouse(spark, "profiles", f"{scratch_dir}/profiles")
    got = {r.device_num: tuple(r) for r in maintenance.build_device_profiles(wh, log, 2026).collect()}
    rows = maintenance.customer_rows_with_payload(log, 2026).withColumn("age_range", age_band("age")).toPandas()
    rows = rows[rows.device_num.notna() & (rows.device_num != "")]
    expected = {}
    for dev, g in rows.groupby("device_num"):
        g = g.assign(_ct=g.ct.fillna(-(2 ** 62)), _e=g.exts.fillna(""))
        last = g.sort_values(["bdp_day", "_ct", "delivery_session", "_e"]).iloc[-1]
        gender = None if pd.isna(last.gender) else int(last.gender)
        expected[dev] = (dev, last.sources, last.channels, last.device_type, last.area_code, last.age_range,
                         gender, g.bdp_day.min(), g.bdp_day.max(), g.bdp_day.nunique())
    def norm(t):
        return tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in t)

    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in expected.items()}


def test_geo_outliers_found(spark):
    from adwarehouse.operators import reports, subjects
    from tests.logdata import small_log

    def row(i, area, lon, lat):
        # Made-up customer payloads with coordinates.
        exts = f'{{"area_code":"{area}","longitude":"{lon}","latitude":{lat}}}'
        return (f"s{i}", "01", f"d{i}", "1", "a", "c", exts, i, "20240101")

    rows = [row(1, "A", 100.0, 20.0), row(2, "A", 100.2, 20.1), row(3, "A", 103.0, 20.0),
            row(4, "A", 100.1, 20.0), row(5, "B", 50.0, 10.0), row(6, "B", 50.0, 12.5),
            row(7, "", 0.0, 0.0), row(8, "B", "x", 10.0)]
    out = reports.customer_geo_outliers(subjects.dw_customer(small_log(spark, rows), 2024))
    got = sorted((r.delivery_session, r.median_longitude, r.median_latitude) for r in out.collect())
    assert got == [("s3", 100.15, 20.0), ("s5", 50.0, 11.25), ("s6", 50.0, 11.25)]


def test_payloads_with_text_behind_them_are_unreadable(spark):
    from adwarehouse.functions.payload import is_strict_json_object
    # Made-up payloads.
    rows = [('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ('{"a":1}{"b":2}', False), ('{"a":1} x}', False), ('{"a":1},{"b":2}', False),
            ("", False), ("[1]", False), ("{'a':1}", False), ('{"a":', False), (None, None)]
    out = spark.createDataFrame(rows, "exts string, ok boolean").select("ok", is_strict_json_object("exts").alias("got")).collect()
    assert [r.got for r in out] == [r.ok for r in out]
