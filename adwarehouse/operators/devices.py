"""Device analytics: activity, first sight, retention, reach and id hygiene.

Device ids compare as exact text (case, spaces and '' all matter) unless a
function says otherwise. Most operators first reduce rows to distinct
(device, day, ...) keys; map-side partial aggregation collapses a hot device
(an emulator farm may carry a tenth of all rows) before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.functions.clock import day_date
from adwarehouse.functions.payload import payload_field
from adwarehouse.operators.subjects import (
    CUSTOMER_ROWS_SQL, CUSTOMER_WITH_BAND_SQL, PAYLOAD_TEXT_SQL, payload_key_sql,
)
from adwarehouse.schema import CLICK, CUSTOMER, CUBE_DIMS, DAY, DEVICE, EXPOSURE, SESSION, STATUS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _with_device(log: DataFrame) -> DataFrame:
    return log.where(F.col(DEVICE).isNotNull())


def daily_active_devices(log: DataFrame) -> DataFrame:
    """Distinct devices per day at any stage and at stages 01, 03 and 04.

    Reduced to one row per (day, device) with stage flags, so the four
    distinct counts need one shuffle instead of a 4-way expansion.
    """
    # NULL devices keep a group of their own so that a day without any device still shows.
    per_device = log.groupBy(DAY, DEVICE).agg(
        *[F.max((F.col(STATUS) == code).cast("int")).alias(f"s{code}")
          for code in (CUSTOMER, EXPOSURE, CLICK)])
    known = F.col(DEVICE).isNotNull()

    def devices_with(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(known, F.col(flag))), F.lit(0)).cast("bigint")

    return per_device.groupBy(DAY).agg(
        F.count(DEVICE).cast("bigint").alias("active_devices"),
        devices_with(f"s{CUSTOMER}").alias("customer_devices"),
        devices_with(f"s{EXPOSURE}").alias("exposed_devices"),
        devices_with(f"s{CLICK}").alias("clicking_devices"),
    )


def _first_day(df: DataFrame) -> DataFrame:
    """Add ``first_day``: the device's least day, over a frame partitioned by device."""
    return df.withColumn("first_day", F.min(DAY).over(Window.partitionBy(DEVICE)))


def new_devices_daily(log: DataFrame) -> DataFrame:
    """Per (day, source): devices first seen that day against returning devices."""
    dds = _with_device(log).select(DEVICE, DAY, "sources").distinct()
    flagged = _first_day(dds).withColumn("is_new", (F.col(DAY) == F.col("first_day")).cast("int"))
    return flagged.groupBy(DAY, "sources").agg(
        F.sum("is_new").cast("bigint").alias("new_devices"),
        F.sum(1 - F.col("is_new")).cast("bigint").alias("returning_devices"),
    )


def device_retention(log: DataFrame, last_log_day: str,
                     offsets: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Per cohort day: devices first seen then and how many return after 1, 7 and 14 days.

    A column is NULL when that later day lies after ``last_log_day``.
    """
    dd = _with_device(log).select(DEVICE, DAY).distinct()
    dd = _first_day(dd).withColumn("_lag", F.datediff(day_date(DAY), day_date("first_day")))
    per_device = dd.groupBy(DEVICE, "first_day").agg(
        *[F.max((F.col("_lag") == k).cast("int")).alias(f"d{k}") for k in offsets])
    cohorts = per_device.groupBy(F.col("first_day").alias("cohort_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort"),
        *[F.sum(f"d{k}").cast("bigint").alias(f"d{k}") for k in offsets])
    cols = [F.col("cohort_day"), F.col("cohort")]
    for k in offsets:
        reachable = F.date_add(day_date("cohort_day"), k) <= day_date(F.lit(last_log_day))
        cols.append(F.when(reachable, F.col(f"d{k}")).cast("bigint").alias(f"d{k}"))
    return cohorts.select(*cols)


def rolling_7day_reach(customer: DataFrame, log_days: DataFrame, width: int = 7) -> DataFrame:
    """Per (day D, source): distinct devices over D-6..D and on D alone.

    Each distinct (device, source, day) is spread to the ``width`` days it
    counts towards, then counted per target day; only days present in
    ``log_days`` (one column ``bdp_day``) are reported.
    """
    dsd = _with_device(customer).select(DEVICE, "sources", DAY).distinct()
    spread = dsd.select(
        DEVICE, "sources", F.col(DAY).alias("_seen"),
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_k"),
    ).withColumn(DAY, F.date_format(F.date_add(day_date("_seen"), F.col("_k")), "yyyyMMdd"))
    days = log_days.select(DAY).distinct()
    spread = spread.join(days, DAY, "left_semi")
    return spread.groupBy(DAY, "sources").agg(
        F.count_if(F.col("_k") == 0).cast("bigint").alias("devices_1d"),  # rows are distinct already
        F.count_distinct(DEVICE).cast("bigint").alias("devices_7d"),
    ).where(F.col("devices_7d") > 0)


def top_devices_by_rows(log: DataFrame, total_rows: int, n: int = 20) -> DataFrame:
    """The ``n`` devices with most rows, with sessions, days, ID texts and
    ``share`` of ``total_rows`` (all log rows)."""
    order = [F.col("rows").desc(), F.col(DEVICE).asc()]
    top = (_with_device(log).groupBy(DEVICE).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
           .orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    # Sessions, days and payloads are only looked at for the few devices that made it.
    idcard = F.when(F.col(STATUS) == CUSTOMER, payload_field("idcard"))
    ranked = _with_device(log).join(F.broadcast(top), DEVICE).groupBy("rank", DEVICE, "rows").agg(
        F.count_distinct(SESSION).cast("bigint").alias("sessions"),
        F.count_distinct(DAY).cast("bigint").alias("days"),
        F.count_distinct(idcard).cast("bigint").alias("idcards"))
    return ranked.select(
        F.col("rank").cast("int"), DEVICE, "rows", "sessions", "days", "idcards",
        (F.col("rows") / F.lit(total_rows)).cast("double").alias("share"))


def devices_in_many_groups(customer_with_band: DataFrame) -> DataFrame:
    """(day, device) pairs spread over more than one demographic mart group."""
    group = F.struct(*[F.col(c) for c in CUBE_DIMS])
    per = _with_device(customer_with_band).groupBy(DAY, DEVICE).agg(
        F.count_distinct(group).cast("bigint").alias("groups"),
        F.count_distinct("idcard").cast("bigint").alias("idcards"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    return per.where(F.col("groups") > 1)


def canonical_device(device) -> F.Column:
    """Device id without surrounding white space and with ASCII letters lower-cased."""
    c = F.col(device) if isinstance(device, str) else device
    return F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), _UPPER, _UPPER.lower())


def device_id_variants(log: DataFrame) -> DataFrame:
    """Spellings of a device id that differ only in case or surrounding spaces."""
    per = (log.where(F.col(DEVICE).isNotNull() & (F.col(DEVICE) != ""))
           .groupBy(DEVICE).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
           .withColumn("canonical", canonical_device(DEVICE)))
    counted = per.withColumn(
        "spellings", F.count(F.lit(1)).over(Window.partitionBy("canonical")).cast("bigint"))
    return counted.where(F.col("spellings") >= 2).select("canonical", DEVICE, "rows", "spellings")


def device_sessions_histogram(log: DataFrame) -> DataFrame:
    """How many devices have 1, 2, 3 ... distinct sessions, with the cumulative share."""
    per = _with_device(log).groupBy(DEVICE).agg(F.count_distinct(SESSION).cast("bigint").alias("sessions"))
    hist = per.groupBy("sessions").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))
    # The histogram has one row per distinct session count: small enough for one window.
    w = Window.orderBy("sessions").rowsBetween(Window.unboundedPreceding, 0)
    return hist.select(
        "sessions", "devices",
        (F.sum("devices").over(w) / F.sum("devices").over(Window.partitionBy())).cast("double")
        .alias("cumulative_share"))


# Expected results as DuckDB SQL over a view named delivery_log.
DAILY_ACTIVE_DEVICES_SQL = """
SELECT bdp_day, CAST(count(DISTINCT device_num) AS BIGINT) AS active_devices,
       CAST(count(DISTINCT CASE WHEN delivery_status = '01' THEN device_num END) AS BIGINT) AS customer_devices,
       CAST(count(DISTINCT CASE WHEN delivery_status = '03' THEN device_num END) AS BIGINT) AS exposed_devices,
       CAST(count(DISTINCT CASE WHEN delivery_status = '04' THEN device_num END) AS BIGINT) AS clicking_devices
FROM delivery_log GROUP BY bdp_day
"""

NEW_DEVICES_DAILY_SQL = """
WITH d AS (SELECT DISTINCT device_num, bdp_day, sources FROM delivery_log WHERE device_num IS NOT NULL),
     f AS (SELECT device_num, min(bdp_day) AS first_day FROM d GROUP BY device_num)
SELECT bdp_day, sources,
       CAST(count(DISTINCT CASE WHEN bdp_day = first_day THEN device_num END) AS BIGINT) AS new_devices,
       CAST(count(DISTINCT CASE WHEN bdp_day > first_day THEN device_num END) AS BIGINT) AS returning_devices
FROM d JOIN f USING (device_num) GROUP BY bdp_day, sources
"""

DEVICE_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT device_num, try_strptime(bdp_day, '%Y%m%d') AS t, bdp_day
           FROM delivery_log WHERE device_num IS NOT NULL),
     f AS (SELECT device_num, min(bdp_day) AS cohort_day FROM d GROUP BY device_num),
     x AS (SELECT f.device_num, f.cohort_day,
                  max(CASE WHEN date_diff('day', try_strptime(f.cohort_day, '%Y%m%d'), d.t) = 1 THEN 1 ELSE 0 END) AS r1,
                  max(CASE WHEN date_diff('day', try_strptime(f.cohort_day, '%Y%m%d'), d.t) = 7 THEN 1 ELSE 0 END) AS r7,
                  max(CASE WHEN date_diff('day', try_strptime(f.cohort_day, '%Y%m%d'), d.t) = 14 THEN 1 ELSE 0 END) AS r14
           FROM f JOIN d USING (device_num) GROUP BY f.device_num, f.cohort_day),
     last AS (SELECT try_strptime(max(bdp_day), '%Y%m%d') AS last_t FROM delivery_log)
SELECT cohort_day, CAST(count(*) AS BIGINT) AS cohort,
       CAST(CASE WHEN try_strptime(cohort_day, '%Y%m%d') + INTERVAL 1 DAY <= any_value(last_t) THEN sum(r1) END AS BIGINT) AS d1,
       CAST(CASE WHEN try_strptime(cohort_day, '%Y%m%d') + INTERVAL 7 DAY <= any_value(last_t) THEN sum(r7) END AS BIGINT) AS d7,
       CAST(CASE WHEN try_strptime(cohort_day, '%Y%m%d') + INTERVAL 14 DAY <= any_value(last_t) THEN sum(r14) END AS BIGINT) AS d14
FROM x, last GROUP BY cohort_day
"""

DEVICE_ID_VARIANTS_SQL = """
WITH p AS (SELECT device_num, CAST(count(*) AS BIGINT) AS rows,
                  translate(regexp_replace(device_num, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical
           FROM delivery_log WHERE device_num IS NOT NULL AND device_num <> '' GROUP BY device_num),
     c AS (SELECT *, CAST(count(*) OVER (PARTITION BY canonical) AS BIGINT) AS spellings FROM p)
SELECT canonical, device_num, rows, spellings FROM c WHERE spellings >= 2
"""

DEVICE_SESSIONS_HISTOGRAM_SQL = """
WITH p AS (SELECT device_num, CAST(count(DISTINCT delivery_session) AS BIGINT) AS sessions
           FROM delivery_log WHERE device_num IS NOT NULL GROUP BY device_num),
     h AS (SELECT sessions, CAST(count(*) AS BIGINT) AS devices FROM p GROUP BY sessions)
SELECT sessions, devices,
       CAST(sum(devices) OVER (ORDER BY sessions ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / sum(devices) OVER () AS cumulative_share
FROM h
"""

ROLLING_7DAY_REACH_SQL = f"""
WITH c AS (SELECT DISTINCT device_num, sources, bdp_day FROM ({CUSTOMER_ROWS_SQL}) WHERE device_num IS NOT NULL),
     days AS (SELECT DISTINCT bdp_day FROM delivery_log)
SELECT days.bdp_day, c.sources,
       CAST(count(DISTINCT CASE WHEN c.bdp_day = days.bdp_day THEN c.device_num END) AS BIGINT) AS devices_1d,
       CAST(count(DISTINCT c.device_num) AS BIGINT) AS devices_7d
FROM days JOIN c
  ON date_diff('day', try_strptime(c.bdp_day, '%Y%m%d'), try_strptime(days.bdp_day, '%Y%m%d')) BETWEEN 0 AND 6
GROUP BY days.bdp_day, c.sources
"""

TOP_DEVICES_BY_ROWS_SQL = f"""
WITH j AS (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log),
     p AS (SELECT device_num, CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(DISTINCT delivery_session) AS BIGINT) AS sessions,
                  CAST(count(DISTINCT bdp_day) AS BIGINT) AS days,
                  CAST(count(DISTINCT CASE WHEN delivery_status = '01' THEN {payload_key_sql('idcard')} END) AS BIGINT) AS idcards
           FROM j WHERE device_num IS NOT NULL GROUP BY device_num)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, device_num) AS INTEGER) AS rank, device_num, rows, sessions,
       days, idcards, rows / (SELECT count(*) FROM delivery_log)::DOUBLE AS share
FROM p ORDER BY rows DESC, device_num LIMIT 20
"""

DEVICES_IN_MANY_GROUPS_SQL = f"""
SELECT bdp_day, device_num,
       CAST(count(DISTINCT (sources, channels, device_type, age_range, gender, area_code)) AS BIGINT) AS groups,
       CAST(count(DISTINCT idcard) AS BIGINT) AS idcards, CAST(count(*) AS BIGINT) AS rows
FROM ({CUSTOMER_WITH_BAND_SQL}) WHERE device_num IS NOT NULL
GROUP BY bdp_day, device_num HAVING count(DISTINCT (sources, channels, device_type, age_range, gender, area_code)) > 1
"""
