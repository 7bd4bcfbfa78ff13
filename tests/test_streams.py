"""Streaming jobs: final tables equal the batch results, and restarts add nothing."""

from __future__ import annotations

import os
from collections import Counter

from adwarehouse.operators import marts, subjects
from adwarehouse.sources.log import read_log
from adwarehouse.streaming import streams
from tests.conftest import data


def _log_folder(scratch_dir, parts=3):
    """Copy the small log into a folder of several files, as a stream source would see it."""
    import pyarrow.parquet as pq
    table = pq.read_table(data("sf0.001/delivery_log.parquet"))
    folder = os.path.join(scratch_dir, "log")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_customer_subject_and_restart(spark, scratch_dir):
    src = _log_folder(scratch_dir)
    table, ckpt = os.path.join(scratch_dir, "cust"), os.path.join(scratch_dir, "ckpt")
    first = streams.stream_customer_subject(spark, src, table, ckpt, 2026)
    again = streams.stream_customer_subject(spark, src, table, ckpt, 2026)
    expected = _rows(subjects.dw_customer(read_log(spark, src), 2026))
    assert _rows(first) == expected
    assert _rows(again) == expected


def test_stream_mart_replayed_batch_does_not_double_count(spark, scratch_dir):
    src = _log_folder(scratch_dir)
    table, ckpt = os.path.join(scratch_dir, "mart"), os.path.join(scratch_dir, "ckpt")
    streams.stream_customer_sources_mart(spark, src, table, ckpt)
    # A second run from a fresh checkpoint replays every batch id into the same table.
    out = streams.stream_customer_sources_mart(spark, src, table, os.path.join(scratch_dir, "ckpt2"))
    expected = _rows(marts.dm_customer_sources(subjects.dw_customer(read_log(spark, src))))
    assert _rows(out) == expected


def test_stream_hourly_counts_match_batch(spark, scratch_dir):
    src = _log_folder(scratch_dir)
    out = streams.stream_hourly_stage_counts(spark, src, os.path.join(scratch_dir, "h"),
                                             os.path.join(scratch_dir, "c"))
    log = read_log(spark, src)
    from pyspark.sql import functions as F
    from adwarehouse.schema import KNOWN_STAGES
    batch = (log.where(F.col("ct").isNotNull() & F.col("delivery_status").isin(KNOWN_STAGES))
             .groupBy((F.floor(F.col("ct") / 3600000) * 3600000).alias("window_start"), "delivery_status")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("device_num").alias("devices")))
    assert _rows(out.select("window_start", "delivery_status", "rows", "devices")) == _rows(batch)


def test_stream_late_monitor_matches_batch(spark, scratch_dir):
    from pyspark.sql import functions as F
    from adwarehouse.functions.clock import day_date, local_date
    src = _log_folder(scratch_dir)
    out = streams.stream_late_row_monitor(spark, src, os.path.join(scratch_dir, "late"),
                                          os.path.join(scratch_dir, "c"))
    log = read_log(spark, src)
    lag = F.datediff(day_date("bdp_day"), local_date("ct"))
    batch = log.groupBy("bdp_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("ct").isNotNull() & (lag > 0)).cast("int")).alias("late"),
        F.sum(F.col("ct").isNull().cast("int")).alias("null_ct"),
        F.coalesce(F.max(F.when(F.col("ct").isNotNull(), F.greatest(lag, F.lit(0)))), F.lit(0)).alias("m"))
    assert _rows(out) == _rows(batch)


def test_stream_registrations_match_batch(spark, scratch_dir):
    from pyspark.sql import functions as F
    src = _log_folder(scratch_dir)
    table = os.path.join(scratch_dir, "reg")
    out = streams.stream_registrations(spark, src, table, os.path.join(scratch_dir, "c"))
    reg = subjects.dw_register(read_log(spark, src))
    linked = reg.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    batch = linked.groupBy("sources").agg(
        F.count(F.lit(1)).alias("registrations"), F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("delivery_session").alias("sessions"))
    assert _rows(out) == _rows(batch)
    assert _rows(streams.register_rows(spark, table)) == _rows(reg)


def test_a_wrong_future_clock_makes_no_later_row_late(spark, scratch_dir):
    from tests.logdata import small_log
    src, table, progress = (os.path.join(scratch_dir, x) for x in ("in", "hours", "c"))
    hour = 3_600_000
    # Made-up rows: one sixty days ahead, then in the next run one on time.
    for k, ct in enumerate((60 * 24 * hour, hour)):
        small_log(spark, [(f"s{k}", "03", "d", "1", "a", "c", None, ct, "20240101")]).write.mode("append").parquet(src)
        out = streams.stream_hourly_stage_counts(spark, src, table, progress)
    assert {(r.window_start, r.rows, r.devices) for r in out.collect()} == {(60 * 24 * hour, 1, 1), (hour, 1, 1)}


def test_copies_and_clicks_that_arrive_after_a_restart_are_matched(spark, scratch_dir):
    from tests.logdata import small_log
    src, progress = os.path.join(scratch_dir, "in"), lambda name: os.path.join(scratch_dir, name)
    # Made-up rows: an exposure, then its resent copy with a much later click, then a click that comes before its exposure.
    row = lambda session, stage, ct, day: (session, stage, "d", "1", "a", None, None, ct, day)
    month = 30 * 24 * 3_600_000
    deliveries = [[row("s", "03", 5, "20240101"), row("s", "03", 5, "20240101"), row("t", "04", month, "20240131")],
                  [row("s", "03", 5, "20240101"), row("s", "03", 5, "20240102"), row("s", "04", 2 * month, "20240301")],
                  [row("t", "03", 7, "20240101"), row("t", "04", month, "20240131")]]
    for k in range(len(deliveries) + 1):  # the last run finds nothing new
        for r in deliveries[k:k + 1]:
            small_log(spark, r).write.mode("append").parquet(src)
        distinct = streams.stream_dedup_log(spark, src, progress("rows"), progress("c1"))
        matched = streams.stream_exposure_clicks(spark, src, progress("clicks"), progress("c2"))
        rows = [r for delivery in deliveries[:k + 1] for r in delivery]
        assert _rows(distinct) == Counter(set(rows))
        assert _rows(matched) == Counter({(a[0], a[7], b[7], b[7] - a[7]) for a in rows for b in rows if a[0] == b[0] and (a[1], b[1]) == ("03", "04") and b[7] >= a[7]})


def test_a_repeated_batch_of_the_deduplicated_log_adds_nothing(spark, scratch_dir):
    import shutil
    src = _log_folder(scratch_dir)
    table, progress = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "c")
    first = _rows(streams.stream_dedup_log(spark, src, table, progress))
    # The stream forgets that its last batch was finished, as after a stop between writing and noting it.
    commits = os.path.join(progress, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    shutil.move(os.path.join(commits, last), os.path.join(scratch_dir, "forgotten"))
    shutil.move(os.path.join(commits, f".{last}.crc"), os.path.join(scratch_dir, "forgotten.crc"))
    assert _rows(streams.stream_dedup_log(spark, src, table, progress)) == first
