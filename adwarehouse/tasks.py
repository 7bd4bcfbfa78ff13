"""Ready-to-run warehouse tasks.

Each task takes a SparkSession and the folder holding the input tables
(``delivery_log``, ``delivery_log_redo``, ``stage_codes``, ``age_bands`` as
Parquet) and returns a DataFrame. Tasks that write tables put them in a new
folder under the session's shared work folder (``spark.checkpoint.dir``) and
return what they wrote.
"""

from __future__ import annotations

import datetime
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse import schema as S
from adwarehouse.functions.bands import age_band, register_age_band_function, stage_label, is_known_stage
from adwarehouse.functions.days import in_range, on_day, on_day_stage, parse_day
from adwarehouse.operators import (
    approx, attribution, behaviour, devices, graph, marts, models, quality, reports, sessions, subjects, timelines,
)
from adwarehouse.plans import jobs, maintenance, sharing, summaries
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.sources import log as logsrc
from adwarehouse.sources import lookup
from adwarehouse.sources.checkpoints import materialize
from adwarehouse.sources.tables import rebalance_days
from adwarehouse.streaming import streams

# The sample log was recorded in 2026; ages are computed as of that year.
AS_OF_YEAR = 2026
# Sessions first seen up to this day train the conversion models; later ones are scored.
MODEL_TRAIN_UNTIL = "20260324"
# A day that is delivered a third time, with its first rows again.
RESTORED_DAY = "20260315"
# Devices that the erasure task takes out of the sample log.
ERASED_DEVICES = ["A7F30C5E91D2B468"]


# --- inputs -------------------------------------------------------------------

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.read_log(spark, table_path(data_dir, "delivery_log"))


def redelivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.read_log(spark, table_path(data_dir, "delivery_log_redo"))


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return subjects.dw_customer(delivery_log(spark, data_dir), AS_OF_YEAR)


def customer_with_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return subjects.with_age_range(customer_rows(spark, data_dir))


def log_days(log: DataFrame) -> list[str]:
    """Distinct calendar-valid load days of a log, in order (one short list per calendar)."""
    days = [r[0] for r in log.select(S.DAY).distinct().collect()]
    out = []
    for d in days:
        try:
            parse_day(d)
        except ValueError:
            continue
        out.append(d)
    return sorted(out)


def day_bounds(log: DataFrame) -> tuple[str, str]:
    """(first, last) load day of the log."""
    r = log.agg(F.min(S.DAY), F.max(S.DAY)).first()
    return r[0], r[1]


def work_root(spark: SparkSession) -> str:
    """A new folder for one task's tables under the session's shared work folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
    return f"{base.rstrip('/')}/adwarehouse/{uuid.uuid4().hex}"


def new_warehouse(spark: SparkSession) -> Warehouse:
    root = work_root(spark)
    return Warehouse(spark, database=f"adw_{root.rsplit('/', 1)[-1][:16]}", root=root)


def _full_range(log: DataFrame) -> tuple[str, str]:
    """Range covering every valid load day: [first, day after last). Of a log without any, a day that has no rows."""
    days = log_days(log) or ["19700101"]
    last = parse_day(days[-1]) + datetime.timedelta(days=1)
    return days[0], last.strftime("%Y%m%d")


# --- subjects and marts (pure transforms over all days) -------------------------

def scan_table_projection(spark, data_dir):
    """Projection of the raw log through SQL expressions, as a scan would apply them."""
    return logsrc.scan_projection(spark, table_path(data_dir, "delivery_log"), [
        "delivery_session", "delivery_status", "device_num",
        "get_json_object(exts, '$.idcard') AS idcard", "ct", "bdp_day"])


def filter_day(spark, data_dir):
    log = delivery_log(spark, data_dir)
    first, _ = day_bounds(log)
    return log.where(on_day(first))


def filter_day_stage(spark, data_dir):
    log = delivery_log(spark, data_dir)
    first, _ = day_bounds(log)
    return log.where(on_day_stage(first, S.CUSTOMER))


def filter_day_range(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return log.where(in_range(begin, end))


def dw_subject(spark, data_dir):
    """Generic subject: bid rows with creative, advertiser and bid price."""
    log = delivery_log(spark, data_dir)
    exprs = ["delivery_session", "delivery_status", "device_num", "device_type", "sources",
             "channels", "get_json_object(exts, '$.matter_id') AS matter_id",
             "get_json_object(exts, '$.aid') AS aid",
             "get_json_object(exts, '$.bid_price') AS bid_price", "ct", "bdp_day"]
    return subjects.dw_subject(log, exprs, F.col(S.STATUS) == S.BID)


def dw_customer(spark, data_dir):
    return customer_rows(spark, data_dir)


def dw_exposure(spark, data_dir):
    return subjects.dw_exposure(delivery_log(spark, data_dir))


def dw_click(spark, data_dir):
    return subjects.dw_click(delivery_log(spark, data_dir))


def dw_register(spark, data_dir):
    return subjects.dw_register(delivery_log(spark, data_dir))


def dm_customer_input(spark, data_dir):
    return subjects.dm_customer_input(customer_rows(spark, data_dir))


def extract_payload_fields(spark, data_dir):
    return subjects.extract_payload_fields(delivery_log(spark, data_dir))


def derive_age(spark, data_dir):
    """Age per customer ID text found, with the rows carrying it."""
    c = customer_rows(spark, data_dir)
    return c.groupBy("idcard").agg(F.first("age").alias("age"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def derive_gender(spark, data_dir):
    c = customer_rows(spark, data_dir)
    return c.groupBy("idcard").agg(F.first("gender").alias("gender"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def derive_age_band(spark, data_dir):
    c = customer_rows(spark, data_dir)
    return c.groupBy("age").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "age", age_band("age").alias("age_range"), "rows")


def decode_codes(spark, data_dir):
    """Every stage code in the log with its label and whether it is known."""
    log = delivery_log(spark, data_dir)
    return log.groupBy(S.STATUS).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        S.STATUS, stage_label(S.STATUS).alias("label"), is_known_stage(S.STATUS).alias("known"), "rows")


def count_distinct_devices(spark, data_dir):
    c = customer_rows(spark, data_dir)
    return c.groupBy(S.DAY).agg(marts.count_distinct_devices())


def count_device_events(spark, data_dir):
    c = customer_rows(spark, data_dir)
    return c.groupBy(S.DAY).agg(marts.count_device_events())


def dm_customer_sources(spark, data_dir):
    return marts.dm_customer_sources(customer_rows(spark, data_dir))


def dm_customer_cube(spark, data_dir):
    return marts.dm_customer_cube(customer_rows(spark, data_dir))


def dm_customer_rollup(spark, data_dir):
    return marts.dm_customer_rollup(customer_rows(spark, data_dir))


def dm_exposure_sources(spark, data_dir):
    """Exposure mart written per day for the full range; returns the written rows."""
    log = delivery_log(spark, data_dir)
    return jobs.event_mart_job(new_warehouse(spark), log, "exposure_sources", S.EXPOSURE,
                               jobs.DaySet(*_full_range(log)))


def dm_click_sources(spark, data_dir):
    """Click mart written per day for the full range; returns the written rows."""
    log = delivery_log(spark, data_dir)
    return jobs.event_mart_job(new_warehouse(spark), log, "click_sources", S.CLICK,
                               jobs.DaySet(*_full_range(log)))


def dm_register_sources(spark, data_dir):
    return marts.dm_register_sources(delivery_log(spark, data_dir))


def sql_age_band(spark, data_dir):
    name = register_age_band_function(spark, "age_band")
    return reports.age_band_listing(customer_rows(spark, data_dir), name)


# --- jobs that write tables -------------------------------------------------------

def customer_subject_job(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.customer_subject_job(new_warehouse(spark), log, begin, end, AS_OF_YEAR)


def exposure_subject_job(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.exposure_subject_job(new_warehouse(spark), log, begin, end)


def click_subject_job(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.click_subject_job(new_warehouse(spark), log, begin, end)


def register_subject_job(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.register_subject_job(new_warehouse(spark), log, begin, end)


def dw_subject_generic(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.generic_subject_job(new_warehouse(spark), log, "bid", S.BID,
                                    ["matter_id", "aid", "bid_price"], begin, end)


def custom_subject_job(spark, data_dir):
    """Arrivals with their creative over March 2026, then three days again with only those that name one."""
    log, wh = delivery_log(spark, data_dir), new_warehouse(spark)
    exprs = ["delivery_session", "delivery_status", "device_num", "sources", "channels",
             "get_json_object(exts, '$.matter_id') AS creative", "ct", "bdp_day"]
    jobs.custom_subject_job(wh, log, "arrival", exprs, "delivery_status = '05'", "20260302", "20260401", partitions=4)
    jobs.custom_subject_job(wh, log, "arrival", exprs, "delivery_status = '05' AND creative IS NOT NULL",
                            "20260310", "20260313", partitions=4)
    return wh.read("arrival")


def customer_marts_job(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    wh = new_warehouse(spark)
    jobs.customer_subject_job(wh, log, begin, end, AS_OF_YEAR)
    return jobs.customer_marts_job(wh, begin, end)


def daily_warehouse_run(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.daily_warehouse_run(new_warehouse(spark), log, begin, end, AS_OF_YEAR)


def backfill_subjects(spark, data_dir):
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    return jobs.backfill_subjects(new_warehouse(spark), log, begin, end, AS_OF_YEAR)


def refresh_marts(spark, data_dir):
    """Both customer marts for every day; returns the source mart."""
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    wh = new_warehouse(spark)
    jobs.customer_subject_job(wh, log, begin, end, AS_OF_YEAR)
    jobs.customer_marts_job(wh, begin, end)
    return wh.read("customer_sources")


def write_partition_overwrite(spark, data_dir):
    """Write the click subject, rewrite its first day from a changed copy, read all back."""
    log = delivery_log(spark, data_dir)
    begin, end = _full_range(log)
    wh = new_warehouse(spark)
    jobs.click_subject_job(wh, log, begin, end)
    first = begin
    jobs.click_subject_job(wh, log, first, first)
    return wh.read("click")


def write_rebalanced(spark, data_dir):
    """Exposure rows rebalanced by day before writing; rows are unchanged."""
    return rebalance_days(subjects.dw_exposure(delivery_log(spark, data_dir)))


def restate_redelivered_days(spark, data_dir):
    wh = new_warehouse(spark)
    log = delivery_log(spark, data_dir)
    maintenance.load_raw_log(wh, log)
    raw = wh.read("raw_log")
    jobs.daily_warehouse_run(wh, raw, days=log_days(log), as_of_year=AS_OF_YEAR)
    return maintenance.restate_redelivered_days(wh, redelivery_log(spark, data_dir), AS_OF_YEAR)


def raw_log_load_validate(spark, data_dir):
    return maintenance.load_raw_log(new_warehouse(spark), delivery_log(spark, data_dir))


def dedup_raw_log(spark, data_dir):
    return maintenance.dedup_raw_log(new_warehouse(spark), delivery_log(spark, data_dir))


def device_profile_upsert(spark, data_dir):
    return maintenance.build_device_profiles(new_warehouse(spark), delivery_log(spark, data_dir),
                                             AS_OF_YEAR)


def device_history_job(spark, data_dir):
    """What each device was and from which day to which, merged from the whole log."""
    rows = maintenance.customer_rows_with_payload(delivery_log(spark, data_dir), AS_OF_YEAR)
    return maintenance.merge_device_history(new_warehouse(spark), rows)


def erase_devices_job(spark, data_dir):
    """The source mart after the devices of ``ERASED_DEVICES`` were erased from the whole warehouse."""
    wh = new_warehouse(spark)
    maintenance.load_raw_log(wh, delivery_log(spark, data_dir))
    raw = wh.read("raw_log")
    jobs.daily_warehouse_run(wh, raw, days=log_days(raw), as_of_year=AS_OF_YEAR)
    return maintenance.erase_devices(wh, ERASED_DEVICES)


def repair_raw_log(spark, data_dir):
    return maintenance.repair_raw_log(new_warehouse(spark), delivery_log(spark, data_dir))


def approx_period_reach(spark, data_dir):
    wh = new_warehouse(spark)
    maintenance.store_daily_sketches(wh, delivery_log(spark, data_dir))
    return maintenance.period_reach_from_store(wh)


# --- cost and attribution -------------------------------------------------------

def advertiser_spend_daily(spark, data_dir):
    return attribution.advertiser_spend_daily(delivery_log(spark, data_dir))


def registration_attribution(spark, data_dir):
    return attribution.registration_attribution(delivery_log(spark, data_dir))


def source_audience_overlap(spark, data_dir):
    return attribution.source_audience_overlap(delivery_log(spark, data_dir))


def source_reach_forecast(spark, data_dir):
    """Devices per source in the week after the last day that models learn from."""
    return attribution.source_reach_forecast(delivery_log(spark, data_dir), MODEL_TRAIN_UNTIL)


# --- reports ------------------------------------------------------------------

def daily_active_devices(spark, data_dir):
    return devices.daily_active_devices(delivery_log(spark, data_dir))


def new_devices_daily(spark, data_dir):
    return devices.new_devices_daily(delivery_log(spark, data_dir))


def device_retention(spark, data_dir):
    log = delivery_log(spark, data_dir)
    _, last = day_bounds(log)
    return devices.device_retention(log, last)


def rolling_7day_reach(spark, data_dir):
    log = delivery_log(spark, data_dir)
    return devices.rolling_7day_reach(subjects.dw_customer(log, AS_OF_YEAR), log.select(S.DAY))


def top_devices_by_rows(spark, data_dir):
    log = delivery_log(spark, data_dir)
    return devices.top_devices_by_rows(log, log.count())


def devices_in_many_groups(spark, data_dir):
    return devices.devices_in_many_groups(customer_with_band(spark, data_dir))


def device_id_variants(spark, data_dir):
    return devices.device_id_variants(delivery_log(spark, data_dir))


def device_sessions_histogram(spark, data_dir):
    return devices.device_sessions_histogram(delivery_log(spark, data_dir))


def identity_clusters(spark, data_dir):
    return graph.identity_clusters(delivery_log(spark, data_dir))


def device_segments(spark, data_dir):
    log = delivery_log(spark, data_dir)
    feats = behaviour.device_features(log, subjects.dw_customer(log, AS_OF_YEAR))
    return behaviour.device_segments(feats)


def fraud_device_scoring(spark, data_dir):
    return behaviour.fraud_device_scoring(delivery_log(spark, data_dir))


def bid_price_daily(spark, data_dir):
    return reports.bid_price_daily(delivery_log(spark, data_dir))


def arrival_after_click_daily(spark, data_dir):
    return sessions.arrival_after_click_daily(delivery_log(spark, data_dir))


def session_path_counts(spark, data_dir):
    return sessions.session_path_counts(delivery_log(spark, data_dir))


def stage_funnel_daily(spark, data_dir):
    return sessions.stage_funnel_daily(delivery_log(spark, data_dir))


def session_summary(spark, data_dir):
    return sessions.session_summary(delivery_log(spark, data_dir))


def click_through_daily(spark, data_dir):
    return sessions.click_through_daily(delivery_log(spark, data_dir))


def registration_conversion_daily(spark, data_dir):
    return sessions.registration_conversion_daily(delivery_log(spark, data_dir))


def time_to_click_by_source(spark, data_dir):
    return sessions.time_to_click_by_source(delivery_log(spark, data_dir))


def stage_order_anomalies(spark, data_dir):
    return sessions.stage_order_anomalies(delivery_log(spark, data_dir))


def account_devices(spark, data_dir):
    return sessions.account_devices(delivery_log(spark, data_dir))


def source_day_over_day(spark, data_dir):
    log = delivery_log(spark, data_dir)
    first, _ = day_bounds(log)
    return reports.source_day_over_day(subjects.dw_customer(log, AS_OF_YEAR), first)


def source_volume_anomalies(spark, data_dir):
    log = delivery_log(spark, data_dir)
    return reports.source_volume_anomalies(subjects.dw_customer(log, AS_OF_YEAR), log.select(S.DAY))


def hourly_stage_profile(spark, data_dir):
    return reports.hourly_stage_profile(delivery_log(spark, data_dir))


def source_channel_matrix(spark, data_dir):
    return reports.source_channel_matrix(customer_rows(spark, data_dir))


def customer_demographics_daily(spark, data_dir):
    return reports.customer_demographics_daily(customer_with_band(spark, data_dir))


def area_daily_reach(spark, data_dir):
    return reports.area_daily_reach(customer_rows(spark, data_dir))


def geo_grid_reach(spark, data_dir):
    return reports.geo_grid_reach(customer_rows(spark, data_dir))


def customer_geo_outliers(spark, data_dir):
    return reports.customer_geo_outliers(customer_rows(spark, data_dir))


def creative_daily_performance(spark, data_dir):
    return reports.creative_daily_performance(delivery_log(spark, data_dir))


def advertiser_daily_reach(spark, data_dir):
    return reports.advertiser_daily_reach(delivery_log(spark, data_dir))


def top_channels_daily(spark, data_dir):
    return reports.top_channels_daily(customer_rows(spark, data_dir))


def age_band_report(spark, data_dir):
    bands = spark.read.parquet(table_path(data_dir, "age_bands"))
    return reports.age_band_report(customer_with_band(spark, data_dir), bands)


def stage_code_report(spark, data_dir):
    codes = spark.read.parquet(table_path(data_dir, "stage_codes"))
    return reports.stage_code_report(delivery_log(spark, data_dir), codes)


def duplicate_rows_report(spark, data_dir):
    return quality.duplicate_rows_report(delivery_log(spark, data_dir))


def late_rows_report(spark, data_dir):
    return quality.late_rows_report(delivery_log(spark, data_dir))


def payload_quality_report(spark, data_dir):
    return quality.payload_quality_report(delivery_log(spark, data_dir))


def idcard_format_profile(spark, data_dir):
    return quality.idcard_format_profile(customer_with_band(spark, data_dir))


def payload_key_inventory(spark, data_dir):
    return quality.payload_key_inventory(delivery_log(spark, data_dir))


def null_profile_daily(spark, data_dir):
    return quality.null_profile_daily(delivery_log(spark, data_dir))


def redelivery_diff(spark, data_dir):
    redo = redelivery_log(spark, data_dir)
    days = [r[0] for r in redo.select(S.DAY).distinct().collect()]
    old = delivery_log(spark, data_dir).where(F.col(S.DAY).isin(days))
    return quality.redelivery_diff(old, redo)


def mart_consistency_check(spark, data_dir):
    c = customer_rows(spark, data_dir)
    return quality.mart_consistency_check(marts.dm_customer_sources(c), marts.dm_customer_cube(c))


def approx_devices_by_source(spark, data_dir):
    return approx.approx_devices_by_source(delivery_log(spark, data_dir))


def approx_rows_per_device_quantiles(spark, data_dir):
    return approx.approx_rows_per_device_quantiles(delivery_log(spark, data_dir))


def approx_heavy_devices(spark, data_dir):
    return approx.approx_heavy_devices(delivery_log(spark, data_dir))


def click_model(spark, data_dir):
    log = delivery_log(spark, data_dir)
    return models.conversion_model(subjects.dw_customer(log, AS_OF_YEAR), log, S.CLICK,
                                   MODEL_TRAIN_UNTIL)


def registration_model(spark, data_dir):
    log = delivery_log(spark, data_dir)
    return models.conversion_model(subjects.dw_customer(log, AS_OF_YEAR), log, S.REGISTER,
                                   MODEL_TRAIN_UNTIL)


# --- events in order of time ----------------------------------------------------

def device_visits(spark, data_dir):
    return maintenance.store_device_visits(new_warehouse(spark), delivery_log(spark, data_dir))


def last_exposure_before_click(spark, data_dir):
    return timelines.last_exposure_before_click(delivery_log(spark, data_dir))


def open_sessions_peak(spark, data_dir):
    return timelines.open_sessions_peak(delivery_log(spark, data_dir))


def time_to_registration(spark, data_dir):
    return timelines.time_to_registration(delivery_log(spark, data_dir))


def source_removal_credit(spark, data_dir):
    return timelines.source_removal_credit(delivery_log(spark, data_dir))


def click_rate_by_frequency(spark, data_dir):
    return timelines.click_rate_by_frequency(delivery_log(spark, data_dir))


def targeting_version_effect(spark, data_dir):
    return attribution.targeting_version_effect(delivery_log(spark, data_dir))


def shareable_customer_table(spark, data_dir):
    """Tokens come from a new secret each time, so two runs can't be joined with each other."""
    return sharing.publish_customers(new_warehouse(spark), customer_rows(spark, data_dir), secrets.token_bytes(32))


# --- stored summaries and layouts -------------------------------------------------

def redelivery_mart_changes(spark, data_dir):
    """Two redeliveries are applied to stored marts; the second brings one day back to its first rows."""
    log, wh = delivery_log(spark, data_dir), new_warehouse(spark)
    summaries.build_counted_marts(wh, log, AS_OF_YEAR)
    before = materialize(wh.read("customer_cube"))
    for delivery in (redelivery_log(spark, data_dir), log.where(on_day(RESTORED_DAY))):
        summaries.correct_marts(wh, delivery, AS_OF_YEAR)
    return summaries.mart_changes(before, wh.read("customer_cube"))


def reach_by_period(spark, data_dir):
    """The first half of the days is stored first and the rest added, as a daily job would."""
    log, wh = delivery_log(spark, data_dir), new_warehouse(spark)
    days = sorted(r[0] for r in log.select(S.DAY).distinct().collect())
    middle = days[len(days) // 2]
    for part in (F.col(S.DAY) < middle, F.col(S.DAY) >= middle):
        summaries.add_reach_days(wh, log.where(part))
    return summaries.reach_by_period(wh.read("reach_steps"), days)


def log_lookup_layout(spark, data_dir):
    folder = f"{work_root(spark)}/log_by_device_and_time"
    lookup.write_for_lookups(delivery_log(spark, data_dir), folder)
    return lookup.lookup_costs(spark, folder, materialize(lookup.file_bounds(spark, folder)))


# --- streams ------------------------------------------------------------------

def _stream_dirs(spark) -> tuple[str, str]:
    root = work_root(spark)
    return f"{root}/table", f"{root}/checkpoint"


def stream_customer_subject(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_customer_subject(spark, table_path(data_dir, "delivery_log"), table, ckpt, AS_OF_YEAR)


def stream_customer_sources_mart(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_customer_sources_mart(spark, table_path(data_dir, "delivery_log"), table, ckpt)


def stream_hourly_stage_counts(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_hourly_stage_counts(spark, table_path(data_dir, "delivery_log"), table, ckpt)


def stream_dedup_log(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_dedup_log(spark, table_path(data_dir, "delivery_log"), table, ckpt)


def stream_late_row_monitor(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_late_row_monitor(spark, table_path(data_dir, "delivery_log"), table, ckpt)


def stream_registrations(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_registrations(spark, table_path(data_dir, "delivery_log"), table, ckpt)


def stream_exposure_clicks(spark, data_dir):
    table, ckpt = _stream_dirs(spark)
    return streams.stream_exposure_clicks(spark, table_path(data_dir, "delivery_log"), table, ckpt)
