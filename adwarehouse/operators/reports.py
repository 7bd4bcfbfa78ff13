"""Traffic, creative, geography and demographic reports over the log and subjects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.functions.clock import day_date, local_hour
from adwarehouse.functions.payload import payload_field
from adwarehouse.operators import quantiles
from adwarehouse.sources.checkpoints import materialize
from adwarehouse.operators.subjects import (
    AGE_BAND_CASE_SQL, CUSTOMER_ROWS_SQL, CUSTOMER_WITH_BAND_SQL, PAYLOAD_TEXT_SQL, payload_key_sql,
)
from adwarehouse.schema import (
    BID, CLICK, CUSTOMER, DAY, DEVICE, EXPOSURE, KNOWN_STAGES, REGISTER, STATUS,
)

_DECIMAL = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def decimal_text(c: Column) -> Column:
    """A decimal-number text as double; NULL for anything else (NaN and Infinity included)."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def _distinct_devices(alias: str) -> Column:
    return F.count_distinct(DEVICE).cast("bigint").alias(alias)


def _rows(alias: str = "rows") -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(alias)


def bid_price_daily(log: DataFrame) -> DataFrame:
    """Per (day, source): bids and the sum, mean and maximum of parsable bid prices."""
    bids = log.where(F.col(STATUS) == BID).withColumn(
        "_price", decimal_text(payload_field("bid_price")))
    return bids.groupBy(DAY, "sources").agg(
        _rows("bids"),
        F.count("_price").cast("bigint").alias("priced"),
        F.sum("_price").cast("double").alias("price_sum"),
        F.avg("_price").cast("double").alias("price_mean"),
        F.max("_price").cast("double").alias("price_max"))


def creative_daily_performance(log: DataFrame) -> DataFrame:
    """Per (day, creative): customer, exposure, click and registration rows, and click rate."""
    codes = {"customers": CUSTOMER, "exposures": EXPOSURE, "clicks": CLICK, "registrations": REGISTER}
    rows = (log.where(F.col(STATUS).isin(list(codes.values())))
            .withColumn("matter_id", payload_field("matter_id"))
            .where(F.col("matter_id").isNotNull() & (F.col("matter_id") != "")))
    out = rows.groupBy(DAY, "matter_id").agg(
        *[F.sum((F.col(STATUS) == c).cast("int")).cast("bigint").alias(n) for n, c in codes.items()])
    return out.withColumn(
        "click_rate",
        F.when(F.col("exposures") > 0, F.col("clicks") / F.col("exposures")).cast("double"))


def advertiser_daily_reach(log: DataFrame) -> DataFrame:
    """Per (day, advertiser): distinct devices exposed and clicking, and row counts."""
    rows = (log.where(F.col(STATUS).isin(EXPOSURE, CLICK))
            .withColumn("aid", payload_field("aid"))
            .where(F.col("aid").isNotNull() & (F.col("aid") != "")))
    return rows.groupBy(DAY, "aid").agg(
        F.count_distinct(F.when(F.col(STATUS) == EXPOSURE, F.col(DEVICE))).cast("bigint").alias("exposed_devices"),
        F.count_distinct(F.when(F.col(STATUS) == CLICK, F.col(DEVICE))).cast("bigint").alias("clicking_devices"),
        F.sum((F.col(STATUS) == EXPOSURE).cast("int")).cast("bigint").alias("exposures"),
        F.sum((F.col(STATUS) == CLICK).cast("int")).cast("bigint").alias("clicks"))


def area_daily_reach(customer: DataFrame) -> DataFrame:
    """Per (day, area code): distinct devices and customer rows."""
    return customer.groupBy(DAY, "area_code").agg(_distinct_devices("devices"), _rows())


def _coordinates(customer: DataFrame) -> DataFrame:
    return (customer.withColumn("_lon", decimal_text(F.col("longitude")))
            .withColumn("_lat", decimal_text(F.col("latitude"))))


def geo_grid_reach(customer: DataFrame, cell: float = 0.1) -> DataFrame:
    """Distinct devices, rows and days per 0.1-degree cell over the period."""
    inv = round(1 / cell)
    c = _coordinates(customer).where(
        F.col("_lon").between(-180, 180) & F.col("_lat").between(-90, 90))
    c = c.select(
        (F.floor(F.col("_lon") * inv) / inv).cast("double").alias("lon_cell"),
        (F.floor(F.col("_lat") * inv) / inv).cast("double").alias("lat_cell"), DEVICE, DAY)
    return c.groupBy("lon_cell", "lat_cell").agg(
        _distinct_devices("devices"), _rows(), F.count_distinct(DAY).cast("bigint").alias("days"))


def customer_geo_outliers(customer: DataFrame, limit_degrees: float = 1.0) -> DataFrame:
    """Customer rows more than ``limit_degrees`` away from their area's median position."""
    c = materialize(_coordinates(customer).where(
        F.col("area_code").isNotNull() & (F.col("area_code") != "")
        & F.col("_lon").isNotNull() & F.col("_lat").isNotNull()
    ).select("delivery_session", DEVICE, "area_code", "_lon", "_lat"))
    medians = (quantiles.median(c, ["area_code"], "_lon", "median_longitude")
               .join(quantiles.median(c, ["area_code"], "_lat", "median_latitude"), "area_code"))
    j = c.join(medians, "area_code")
    far = ((F.abs(F.col("_lon") - F.col("median_longitude")) > limit_degrees)
           | (F.abs(F.col("_lat") - F.col("median_latitude")) > limit_degrees))
    return j.where(far).select(
        "delivery_session", DEVICE, "area_code",
        F.col("_lon").alias("longitude"), F.col("_lat").alias("latitude"),
        F.col("median_longitude").cast("double"), F.col("median_latitude").cast("double"))


def top_channels_daily(customer: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` channels with most distinct customer devices."""
    per = (customer.where(F.col("channels").isNotNull())
           .groupBy(DAY, "channels").agg(_distinct_devices("devices")))
    w = Window.partitionBy(DAY).orderBy(F.col("devices").desc(), F.col("channels").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(DAY, "rank", "channels", "devices")


def source_channel_matrix(customer: DataFrame) -> DataFrame:
    """Rows and devices per (source, channel) over the period with each pair's share of its source."""
    per = customer.groupBy("sources", "channels").agg(_rows(), _distinct_devices("devices"))
    return per.withColumn(
        "share_of_source",
        (F.col("rows") / F.sum("rows").over(Window.partitionBy("sources"))).cast("double"))


def source_day_devices(customer: DataFrame) -> DataFrame:
    """Distinct customer devices per (day, non-NULL source)."""
    return (customer.where(F.col("sources").isNotNull())
            .groupBy(DAY, "sources").agg(_distinct_devices("devices")))


def source_day_over_day(customer: DataFrame, first_log_day: str) -> DataFrame:
    """Per (day, source): devices, the previous calendar day's devices, change and ratio.

    ``prev_devices`` is 0 when the source had no customer row the day before,
    and NULL on ``first_log_day``.
    """
    cur = source_day_devices(customer)
    prev = cur.select(
        F.date_format(F.date_add(day_date(DAY), 1), "yyyyMMdd").alias(DAY),
        "sources", F.col("devices").alias("_prev"))
    j = cur.join(prev, [DAY, "sources"], "left")
    prev_devices = F.when(F.col(DAY) == F.lit(first_log_day), F.lit(None)).otherwise(
        F.coalesce(F.col("_prev"), F.lit(0))).cast("bigint")
    return j.select(DAY, "sources", "devices", prev_devices.alias("prev_devices")).select(
        DAY, "sources", "devices", "prev_devices",
        (F.col("devices") - F.col("prev_devices")).cast("bigint").alias("change"),
        F.when(F.col("prev_devices") > 0, F.col("devices") / F.col("prev_devices"))
        .cast("double").alias("ratio"))


def _shift(day: str, k: Column) -> Column:
    return F.date_format(F.date_add(day_date(day), k), "yyyyMMdd")


def source_volume_anomalies(customer: DataFrame, log_days: DataFrame,
                            window_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days where a source's customer devices lie more than ``threshold`` sample
    deviations from the mean of the previous ``window_days`` calendar days.

    Only days whose previous ``window_days`` days are all in the log are
    judged; a day without devices for a source counts as 0. Each observed
    (day, source) value is spread to the days whose window holds it, and the
    window statistics come from sums and sums of squares, so the zero days
    need no rows of their own.
    """
    known = customer.where(F.col("sources").isNotNull())
    cur = known.groupBy(DAY, "sources").agg(_distinct_devices("devices"))
    ks = F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("_k")
    days = log_days.select(DAY).distinct()
    judged = (days.select(F.col(DAY).alias("_from"), ks)
              .select(_shift("_from", F.col("_k")).alias(DAY))
              .groupBy(DAY).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") == window_days)
              .join(days, DAY, "left_semi").select(DAY))
    earlier = cur.select("sources", F.col("devices").alias("_v"), F.col(DAY).alias("_from"), ks)
    sums = (earlier.select(_shift("_from", F.col("_k")).alias(DAY), "sources", "_v")
            .groupBy(DAY, "sources").agg(F.sum("_v").alias("_s"), F.sum(F.col("_v") * F.col("_v")).alias("_q"))
            .join(judged, DAY, "left_semi"))
    n = float(window_days)
    # Whole numbers, so that a constant series has no deviation at any size.
    total = F.col("_s").cast("decimal(19,0)")
    spread = F.lit(window_days).cast("decimal(3,0)") * F.col("_q").cast("decimal(34,0)") - total * total
    j = sums.join(cur, [DAY, "sources"], "left").select(
        DAY, "sources", F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices"),
        (F.col("_s") / n).alias("mean"),
        F.sqrt(spread.cast("double") / (n * (n - 1))).alias("stddev"))
    out = j.where((F.col("stddev") > 0)
                  & (F.abs(F.col("devices") - F.col("mean")) > threshold * F.col("stddev")))
    return out.select(DAY, "sources", "devices", F.col("mean").cast("double"),
                      F.col("stddev").cast("double"),
                      ((F.col("devices") - F.col("mean")) / F.col("stddev")).cast("double").alias("z"))


def customer_demographics_daily(customer_with_band: DataFrame) -> DataFrame:
    """Per (day, age band, gender): devices, rows and the share of the day's devices."""
    per = customer_with_band.groupBy(DAY, "age_range", "gender").agg(
        _distinct_devices("devices"), _rows())
    day_devices = customer_with_band.groupBy(DAY).agg(_distinct_devices("_day_devices"))
    return per.join(day_devices, DAY).select(
        DAY, "age_range", "gender", "devices", "rows",
        F.try_divide("devices", "_day_devices").cast("double").alias("share"))


def age_band_report(customer_with_band: DataFrame, bands: DataFrame) -> DataFrame:
    """Per age band found: its label from the band list, devices and rows over the period."""
    per = customer_with_band.groupBy("age_range").agg(_distinct_devices("devices"), _rows())
    labels = bands.select(F.col("band_code").alias("age_range"), "label")
    return per.join(labels, "age_range", "left").select("age_range", "label", "devices", "rows")


def age_band_listing(customer: DataFrame, function_name: str) -> DataFrame:
    """Every age found among customer rows, its band from the SQL function and its rows."""
    per = customer.groupBy("age").agg(_rows())
    return per.select("age", F.expr(f"{function_name}(age)").alias("age_range"), "rows")


def hourly_stage_profile(log: DataFrame) -> DataFrame:
    """Rows, devices and days per (known stage, local hour of day)."""
    rows = log.where(F.col("ct").isNotNull() & F.col(STATUS).isin(KNOWN_STAGES))
    return rows.groupBy(STATUS, local_hour("ct").alias("hour")).agg(
        _rows(), _distinct_devices("devices"), F.count_distinct(DAY).cast("bigint").alias("days"))


def stage_code_report(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Every stage code in the log with its label and subject from the code list."""
    per = log.groupBy(STATUS).agg(_rows(), F.count_distinct(DAY).cast("bigint").alias("days"))
    listed = codes.select(F.col("status_code").alias(STATUS), "label", "subject",
                          F.lit(True).alias("_known"))
    return per.join(listed, STATUS, "left").select(
        STATUS, "label", "subject", F.coalesce("_known", F.lit(False)).alias("known"), "rows", "days")


# Expected results as DuckDB SQL over views named delivery_log, stage_codes and age_bands.
_DEC = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"


def decimal_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_DEC}) THEN TRY_CAST({x} AS DOUBLE) END"


BID_PRICE_DAILY_SQL = f"""
WITH b AS (SELECT bdp_day, sources, {decimal_sql(payload_key_sql('bid_price'))} AS price
           FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '02'))
SELECT bdp_day, sources, CAST(count(*) AS BIGINT) AS bids, CAST(count(price) AS BIGINT) AS priced,
       sum(price)::DOUBLE AS price_sum, avg(price)::DOUBLE AS price_mean, max(price)::DOUBLE AS price_max
FROM b GROUP BY bdp_day, sources
"""

CREATIVE_DAILY_PERFORMANCE_SQL = f"""
WITH r AS (SELECT bdp_day, delivery_status, {payload_key_sql('matter_id')} AS matter_id
           FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log
                 WHERE delivery_status IN ('01', '03', '04', '06')))
SELECT bdp_day, matter_id,
       CAST(count(*) FILTER (WHERE delivery_status = '01') AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE delivery_status = '03') AS BIGINT) AS exposures,
       CAST(count(*) FILTER (WHERE delivery_status = '04') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE delivery_status = '06') AS BIGINT) AS registrations,
       CASE WHEN count(*) FILTER (WHERE delivery_status = '03') > 0 THEN
         count(*) FILTER (WHERE delivery_status = '04') / (count(*) FILTER (WHERE delivery_status = '03'))::DOUBLE END
         AS click_rate
FROM r WHERE matter_id IS NOT NULL AND matter_id <> '' GROUP BY bdp_day, matter_id
"""

ADVERTISER_DAILY_REACH_SQL = f"""
WITH r AS (SELECT bdp_day, delivery_status, device_num, {payload_key_sql('aid')} AS aid
           FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status IN ('03', '04')))
SELECT bdp_day, aid,
       CAST(count(DISTINCT CASE WHEN delivery_status = '03' THEN device_num END) AS BIGINT) AS exposed_devices,
       CAST(count(DISTINCT CASE WHEN delivery_status = '04' THEN device_num END) AS BIGINT) AS clicking_devices,
       CAST(count(*) FILTER (WHERE delivery_status = '03') AS BIGINT) AS exposures,
       CAST(count(*) FILTER (WHERE delivery_status = '04') AS BIGINT) AS clicks
FROM r WHERE aid IS NOT NULL AND aid <> '' GROUP BY bdp_day, aid
"""

AREA_DAILY_REACH_SQL = f"""
SELECT bdp_day, area_code, CAST(count(DISTINCT device_num) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS rows
FROM ({CUSTOMER_ROWS_SQL}) GROUP BY bdp_day, area_code
"""

GEO_GRID_REACH_SQL = f"""
WITH c AS (SELECT device_num, bdp_day, {decimal_sql('longitude')} AS lon, {decimal_sql('latitude')} AS lat
           FROM ({CUSTOMER_ROWS_SQL}))
SELECT floor(lon * 10) / 10 AS lon_cell, floor(lat * 10) / 10 AS lat_cell,
       CAST(count(DISTINCT device_num) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT bdp_day) AS BIGINT) AS days
FROM c WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY 1, 2
"""

CUSTOMER_GEO_OUTLIERS_SQL = f"""
WITH c AS (SELECT delivery_session, device_num, area_code, {decimal_sql('longitude')} AS lon,
                  {decimal_sql('latitude')} AS lat FROM ({CUSTOMER_ROWS_SQL})),
     v AS (SELECT * FROM c WHERE area_code IS NOT NULL AND area_code <> '' AND lon IS NOT NULL AND lat IS NOT NULL),
     m AS (SELECT area_code, median(lon) AS median_longitude, median(lat) AS median_latitude FROM v GROUP BY area_code)
SELECT delivery_session, device_num, area_code, lon AS longitude, lat AS latitude,
       median_longitude::DOUBLE AS median_longitude, median_latitude::DOUBLE AS median_latitude
FROM v JOIN m USING (area_code)
WHERE abs(lon - median_longitude) > 1.0 OR abs(lat - median_latitude) > 1.0
"""

TOP_CHANNELS_DAILY_SQL = f"""
WITH p AS (SELECT bdp_day, channels, CAST(count(DISTINCT device_num) AS BIGINT) AS devices
           FROM ({CUSTOMER_ROWS_SQL}) WHERE channels IS NOT NULL GROUP BY bdp_day, channels),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY bdp_day ORDER BY devices DESC, channels) AS INTEGER) AS rank
           FROM p)
SELECT bdp_day, rank, channels, devices FROM r WHERE rank <= 10
"""

SOURCE_CHANNEL_MATRIX_SQL = f"""
WITH p AS (SELECT sources, channels, CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(DISTINCT device_num) AS BIGINT) AS devices
           FROM ({CUSTOMER_ROWS_SQL}) GROUP BY sources, channels)
SELECT sources, channels, rows, devices, rows / sum(rows) OVER (PARTITION BY sources)::DOUBLE AS share_of_source
FROM p
"""

SOURCE_DAY_OVER_DAY_SQL = f"""
WITH cur AS (SELECT bdp_day, sources, CAST(count(DISTINCT device_num) AS BIGINT) AS devices
             FROM ({CUSTOMER_ROWS_SQL}) WHERE sources IS NOT NULL GROUP BY bdp_day, sources),
     f AS (SELECT min(bdp_day) AS first_day FROM delivery_log),
     j AS (SELECT cur.bdp_day, cur.sources, cur.devices,
                  CASE WHEN cur.bdp_day = f.first_day THEN NULL ELSE coalesce(p.devices, 0) END AS prev_devices
           FROM cur CROSS JOIN f LEFT JOIN cur p
             ON p.sources = cur.sources
            AND strftime(try_strptime(p.bdp_day, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') = cur.bdp_day)
SELECT bdp_day, sources, devices, CAST(prev_devices AS BIGINT) AS prev_devices,
       CAST(devices - prev_devices AS BIGINT) AS change,
       CASE WHEN prev_devices > 0 THEN devices / prev_devices::DOUBLE END AS ratio
FROM j
"""

CUSTOMER_DEMOGRAPHICS_DAILY_SQL = f"""
WITH c AS ({CUSTOMER_WITH_BAND_SQL}),
     d AS (SELECT bdp_day, count(DISTINCT device_num) AS n FROM c GROUP BY bdp_day)
SELECT c.bdp_day, age_range, gender, CAST(count(DISTINCT device_num) AS BIGINT) AS devices,
       CAST(count(*) AS BIGINT) AS rows, count(DISTINCT device_num) / any_value(d.n)::DOUBLE AS share
FROM c JOIN d USING (bdp_day) GROUP BY c.bdp_day, age_range, gender
"""

AGE_BAND_REPORT_SQL = f"""
SELECT age_range, any_value(b.label) AS label, CAST(count(DISTINCT device_num) AS BIGINT) AS devices,
       CAST(count(*) AS BIGINT) AS rows
FROM ({CUSTOMER_WITH_BAND_SQL}) c LEFT JOIN age_bands b ON b.band_code = c.age_range
GROUP BY age_range
"""

SQL_AGE_BAND_SQL = f"""
SELECT age, {AGE_BAND_CASE_SQL} AS age_range, rows
FROM (SELECT age, CAST(count(*) AS BIGINT) AS rows FROM ({CUSTOMER_ROWS_SQL}) GROUP BY age)
"""

HOURLY_STAGE_PROFILE_SQL = """
SELECT delivery_status, CAST(((ct + 28800000) // 3600000) % 24 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT device_num) AS BIGINT) AS devices,
       CAST(count(DISTINCT bdp_day) AS BIGINT) AS days
FROM delivery_log
WHERE ct IS NOT NULL AND delivery_status IN ('00', '01', '02', '03', '04', '05', '06')
GROUP BY 1, 2
"""

STAGE_CODE_REPORT_SQL = """
SELECT l.delivery_status, any_value(c.label) AS label, any_value(c.subject) AS subject,
       any_value(c.status_code) IS NOT NULL AS known,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT l.bdp_day) AS BIGINT) AS days
FROM delivery_log l LEFT JOIN stage_codes c ON c.status_code = l.delivery_status
GROUP BY l.delivery_status
"""

SOURCE_VOLUME_ANOMALIES_SQL = f"""
WITH cur AS (SELECT bdp_day, sources, count(DISTINCT device_num) AS devices
             FROM ({CUSTOMER_ROWS_SQL}) WHERE sources IS NOT NULL GROUP BY bdp_day, sources),
     src AS (SELECT DISTINCT sources FROM cur),
     days AS (SELECT DISTINCT bdp_day, try_strptime(bdp_day, '%Y%m%d') AS t FROM delivery_log),
     judged AS (SELECT d.bdp_day, d.t FROM days d
                WHERE (SELECT count(*) FROM days p WHERE date_diff('day', p.t, d.t) BETWEEN 1 AND 7) = 7),
     grid AS (SELECT days.bdp_day, days.t, src.sources, coalesce(cur.devices, 0) AS devices
              FROM days CROSS JOIN src LEFT JOIN cur ON cur.bdp_day = days.bdp_day AND cur.sources = src.sources),
     w AS (SELECT j.bdp_day, g.sources, avg(g.devices) AS mean, stddev_samp(g.devices) AS sd
           FROM judged j JOIN grid g ON date_diff('day', g.t, j.t) BETWEEN 1 AND 7 GROUP BY j.bdp_day, g.sources)
SELECT w.bdp_day, w.sources, CAST(g.devices AS BIGINT) AS devices, w.mean::DOUBLE AS mean, w.sd::DOUBLE AS stddev,
       ((g.devices - w.mean) / w.sd)::DOUBLE AS z
FROM w JOIN grid g ON g.bdp_day = w.bdp_day AND g.sources = w.sources
WHERE w.sd > 0 AND abs(g.devices - w.mean) > 3 * w.sd
"""
