"""Approximate counts, quantiles and heavy hitters with bounded memory.

These trade exactness for fixed-size state so they stay cheap over long
ranges: HyperLogLog for distinct devices (also as stored, mergeable daily
sketches), Greenwald-Khanna style quantiles, and frequent-items sketches for
devices carrying a large share of a day's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.operators.marts import count_device_events
from adwarehouse.schema import CUSTOMER, DAY, DEVICE, STATUS, TRAFFIC_DIMS

# Relative standard deviation of the HyperLogLog++ estimate: 1% keeps a 5%
# error bound several deviations away.
HLL_RSD = 0.01
# log2 of the sketch size for stored daily sketches (2^14 buckets, about 0.8% error).
SKETCH_LG_K = 14


def approx_devices_by_source(log: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Source mart over stage 01 rows with an approximate distinct device count."""
    rows = log.where(F.col(STATUS) == CUSTOMER)
    out = rows.groupBy(DAY, *TRAFFIC_DIMS).agg(
        F.approx_count_distinct(DEVICE, rsd).cast("double").alias("approx_user_count"),
        count_device_events())
    return out.select(*TRAFFIC_DIMS, "approx_user_count", "total_count", DAY)


def daily_reach_sketches(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable distinct-device sketch per (day, source) of stage 01 rows,
    with the exact distinct count of that day alongside."""
    rows = log.where((F.col(STATUS) == CUSTOMER) & F.col(DEVICE).isNotNull())
    # Distinct (day, source, device) first: the exact count is then a plain count,
    # and no distinct-aggregate rewrite has to carry the sketches.
    distinct = rows.select(DAY, "sources", DEVICE).distinct()
    return distinct.groupBy(DAY, "sources").agg(
        F.hll_sketch_agg(DEVICE, lg_k).alias("sketch"),
        F.count(F.lit(1)).cast("bigint").alias("devices"))


def period_reach(sketches: DataFrame) -> DataFrame:
    """Distinct devices per source over all stored days, merged from daily sketches.

    A new day only adds its own sketch row; old days are never reread.
    """
    return sketches.groupBy("sources").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_devices"),
        F.sum("devices").cast("bigint").alias("daily_sum"))


def approx_rows_per_device_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: devices, approximate 50/90/99th percentiles of rows per device, and the max."""
    per = (log.where(F.col(DEVICE).isNotNull())
           .groupBy(DAY, DEVICE).agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per.groupBy(DAY).agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"), q.alias("_q"),
        F.max("n").cast("bigint").alias("max_rows"))
    return out.select(DAY, "devices", *[F.col("_q")[i].cast("bigint").alias(n)
                                        for i, n in enumerate(["q50", "q90", "q99"])], "max_rows")


def approx_heavy_devices(log: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Devices carrying at least ``share`` of a day's rows (with a non-NULL device).

    One frequent-items sketch per day keeps up to ``counters`` devices, or 100
    for each device that can reach the share if that is more. Its counts are
    too high by at most about 1.4 rows in ``counters``, so no device is missed.
    """
    most = math.ceil(1 / share) * 2
    rows = log.where(F.col(DEVICE).isNotNull())
    top = F.expr(f"approx_top_k({DEVICE}, {most}, {max(counters, 50 * most)})")
    days = rows.groupBy(DAY).agg(top.alias("_top"), F.count(F.lit(1)).alias("_rows"))
    found = days.select(DAY, "_rows", F.explode("_top").alias("_d"))
    part = (F.col("_d.count") / F.col("_rows")).cast("double")
    return found.where(part >= share).select(
        DAY, F.col("_d.item").alias(DEVICE), F.col("_d.count").cast("double").alias("approx_rows"), part.alias("share"))
