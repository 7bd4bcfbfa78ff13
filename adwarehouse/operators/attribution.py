"""What advertising costs and which traffic sources earn its results."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.functions.clock import day_date
from adwarehouse.functions.days import parse_day
from adwarehouse.functions.payload import with_payload_fields
from adwarehouse.operators.reports import decimal_sql, decimal_text
from adwarehouse.operators.subjects import PAYLOAD_TEXT_SQL, of_stage, payload_key_sql
from adwarehouse.schema import BID, CLICK, CUSTOMER, DAY, DEVICE, EXPOSURE, LOG_COLUMNS, REGISTER, SESSION, STATUS


def advertiser_spend_daily(log: DataFrame) -> DataFrame:
    """Per (day, advertiser): priced bids, what the shown ones cost, and the cost per click and registration.

    A bid counts once however often its row was sent, and is charged when its
    session has an exposure on any day.
    """
    priced = with_payload_fields(of_stage(log, BID), ["aid", "bid_price"]).withColumn("price", decimal_text(F.col("bid_price")))
    bids = priced.where((F.col("aid") != "") & F.col("price").isNotNull()).select(*LOG_COLUMNS, "aid", "price").distinct()
    reached = {"shown": EXPOSURE, "clicked": CLICK, "registered": REGISTER}
    sessions = log.where(F.col(STATUS).isin(list(reached.values()))).groupBy(SESSION).agg(
        *[F.max(F.col(STATUS) == code).alias(name) for name, code in reached.items()])
    counted = bids.join(sessions, SESSION, "left").groupBy(DAY, "aid").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if("shown").alias("charged"),
        F.coalesce(F.sum(F.when(F.col("shown"), F.col("price"))), F.lit(0.0)).alias("spend"),
        F.count_if(F.col("shown") & F.col("clicked")).alias("clicks"),
        F.count_if(F.col("shown") & F.col("registered")).alias("registrations"))
    return counted.withColumns({"cost_per_click": F.try_divide("spend", "clicks"),
                                "cost_per_registration": F.try_divide("spend", "registrations")})


def registration_attribution(log: DataFrame) -> DataFrame:
    """Per source: registrations it closed, those it assisted, and its share of the credit for them.

    A source assists when it showed the device an ad at or before the
    registration. Exposures are reduced to the first one per device and source
    and registrations to counts per device and time, so a busy device joins few rows.
    """
    registrations = (of_stage(log, REGISTER).where(F.col("ct").isNotNull() & (F.col(DEVICE) != ""))
                     .select(*LOG_COLUMNS).distinct().groupBy(DEVICE, "ct", "sources").agg(F.count(F.lit(1)).alias("n")))
    shown = (of_stage(log, EXPOSURE).where(F.col(DEVICE) != "")
             .groupBy(DEVICE, "sources").agg(F.min("ct").alias("since")))
    moments = registrations.groupBy(DEVICE, "ct").agg(F.sum("n").alias("n"))
    assists = (moments.join(shown, DEVICE).where("since <= ct")
               .withColumn("among", F.count(F.lit(1)).over(Window.partitionBy(DEVICE, "ct"))))
    closed = registrations.select("sources", F.col("n").alias("closed"), F.lit(0).alias("assisted"), F.lit(0.0).alias("credit"))
    assisted = assists.select("sources", F.lit(0).alias("closed"), F.col("n").alias("assisted"), (F.col("n") / F.col("among")).alias("credit"))
    return closed.union(assisted).groupBy("sources").agg(*[F.sum(c).alias(c) for c in ("closed", "assisted", "credit")])


def source_audience_overlap(log: DataFrame) -> DataFrame:
    """Per pair of sources that share target-customer devices: the devices of each, those shared, and the overlap.

    Devices are first counted by the set of sources that reach them, so pairs
    are formed once per set and not once per device.
    """
    reached = of_stage(log, CUSTOMER).where(F.col("sources").isNotNull() & (F.col(DEVICE) != ""))
    sets = (reached.groupBy(DEVICE).agg(F.array_sort(F.collect_set("sources")).alias("reach"))
            .groupBy("reach").agg(F.count(F.lit(1)).alias("n")))
    sizes = sets.select(F.explode("reach").alias("source"), "n").groupBy("source").agg(F.sum("n").alias("devices"))
    pairs = (sets.select("reach", "n", F.posexplode("reach").alias("at", "source_a"))
             .select("source_a", "n", F.explode(F.slice("reach", F.col("at") + 2, F.size("reach"))).alias("source_b"))
             .groupBy("source_a", "source_b").agg(F.sum("n").alias("shared")))
    both = (pairs.join(sizes.select(F.col("source").alias("source_a"), F.col("devices").alias("devices_a")), "source_a")
            .join(sizes.select(F.col("source").alias("source_b"), F.col("devices").alias("devices_b")), "source_b"))
    return both.select("source_a", "source_b", "devices_a", "devices_b", "shared",
                       (F.col("shared") / (F.col("devices_a") + F.col("devices_b") - F.col("shared"))).alias("overlap"))


def source_reach_forecast(log: DataFrame, last_known: str, days: int = 7) -> DataFrame:
    """Per source and each of the ``days`` after ``last_known``: forecast and actual target-customer devices.

    Learned from the three weeks up to ``last_known``, days without rows
    counting 0. All sources share the daily growth, taken from the last week
    against the first, and the pattern of weekdays; each has its own level.
    Rows after ``last_known`` only show in ``actual``.
    """
    last = parse_day(last_known)
    date = day_date(DAY)
    counts = (of_stage(log, CUSTOMER).where(F.col("sources").isNotNull() & date.isNotNull())
              .groupBy("sources", DAY).agg(F.count_distinct(DEVICE).alias("devices")))
    known = counts.where(F.col(DAY) <= last_known).withColumn("age", F.datediff(F.lit(last), date))
    everywhere = Window.partitionBy()  # over one row per day of three weeks
    week = lambda first: F.sum(F.when(F.col("age").between(first, first + 6), F.col("total"))).over(everywhere)
    growth = F.coalesce(F.pow(F.try_divide(week(0), week(14)), F.lit(1 / 14)), F.lit(1.0))
    totals = (known.where("age < 21").groupBy(DAY, "age").agg(F.sum("devices").alias("total"))
              .withColumn("growth", growth).withColumn("scale", F.pow("growth", "age")))
    levels = (known.join(totals.select(DAY, "scale"), DAY, "left").groupBy("sources")
              .agg((F.coalesce(F.sum(F.col("devices") * F.col("scale")), F.lit(0.0)) / 21).alias("level")))
    weekdays = (totals.groupBy(F.dayofweek(date).alias("weekday"), "growth").agg(F.avg(F.col("total") * F.col("scale")).alias("usual"))
                .withColumn("factor", F.coalesce(F.try_divide("usual", F.avg("usual").over(everywhere)), F.lit(1.0))))
    coming = [last + datetime.timedelta(days=k + 1) for k in range(days)]
    ahead = (levels.select("sources", "level", F.explode(F.array(*[F.lit(d.strftime("%Y%m%d")) for d in coming])).alias(DAY))
             .withColumn("weekday", F.dayofweek(date)))
    expected = F.col("level") * F.coalesce(F.col("factor") * F.pow("growth", F.datediff(date, F.lit(last))), F.lit(1.0))
    return (ahead.join(weekdays, "weekday", "left").join(counts, ["sources", DAY], "left")
            .select(DAY, "sources", expected.alias("forecast"), F.coalesce("devices", F.lit(0)).cast("bigint").alias("actual")))


def targeting_version_effect(log: DataFrame) -> DataFrame:
    """Click rate of each version of a targeting model, and how sure its difference from the version before is.

    ``z`` is the difference in standard errors. Versions are whole numbers
    joined by dots and compare number by number, whatever their length.
    """
    rows = with_payload_fields(log.where(F.col(STATUS) == CUSTOMER), ["model_code", "model_version"])
    # \z is the very end; $ would allow a line break behind the version.
    used = rows.where((F.col("model_code") != "") & F.col("model_version").rlike(r"^[0-9]+(\.[0-9]+)*\z")).select("model_code", "model_version", SESSION).distinct()
    clicked = log.where(F.col(STATUS) == CLICK).select(SESSION).distinct().withColumn("clicked", F.lit(True))
    versions = used.join(clicked, SESSION, "left").groupBy("model_code", "model_version").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("clicked").alias("clicked"))
    # Without leading zeros the longer number is the greater one.
    numbers = F.transform(F.split("model_version", r"\."), lambda x: F.struct(F.length(F.ltrim(x, F.lit("0"))), F.ltrim(x, F.lit("0"))))
    order = Window.partitionBy("model_code").orderBy("numbers", "model_version")
    before = F.lag(F.struct("model_version", "sessions", "clicked")).over(order)
    compared = versions.withColumn("numbers", numbers).withColumn("before", before).withColumn("click_rate", F.col("clicked") / F.col("sessions"))
    together = (F.col("clicked") + F.col("before.clicked")) / (F.col("sessions") + F.col("before.sessions"))
    error = F.sqrt(together * (1 - together) * (1 / F.col("sessions") + 1 / F.col("before.sessions")))
    difference = F.col("click_rate") - F.col("before.clicked") / F.col("before.sessions")
    return compared.select("model_code", "model_version", "sessions", "clicked", "click_rate", F.col("before.model_version").alias("previous_version"),
                           F.when(error > 0, difference / error).alias("z"))


# Expected results as DuckDB SQL over a view named delivery_log.
ADVERTISER_SPEND_DAILY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM delivery_log WHERE delivery_status = '02'),
     p AS (SELECT bdp_day, delivery_session, {payload_key_sql('aid')} AS aid, {decimal_sql(payload_key_sql('bid_price'))} AS price
           FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM b)),
     f AS (SELECT bdp_day, aid, price,
                  delivery_session IN (SELECT delivery_session FROM delivery_log WHERE delivery_status = '03') AS shown,
                  delivery_session IN (SELECT delivery_session FROM delivery_log WHERE delivery_status = '04') AS clicked,
                  delivery_session IN (SELECT delivery_session FROM delivery_log WHERE delivery_status = '06') AS registered
           FROM p WHERE aid <> '' AND price IS NOT NULL),
     c AS (SELECT bdp_day, aid, count(*) AS bids, count(*) FILTER (WHERE shown) AS charged,
                  coalesce(sum(price) FILTER (WHERE shown), 0)::DOUBLE AS spend,
                  count(*) FILTER (WHERE shown AND clicked) AS clicks,
                  count(*) FILTER (WHERE shown AND registered) AS registrations
           FROM f GROUP BY bdp_day, aid)
SELECT *, spend / nullif(clicks, 0) AS cost_per_click, spend / nullif(registrations, 0) AS cost_per_registration FROM c
"""

REGISTRATION_ATTRIBUTION_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, * FROM (
             SELECT DISTINCT * FROM delivery_log
             WHERE delivery_status = '06' AND ct IS NOT NULL AND device_num <> '')),
     a AS (SELECT DISTINCT r.id, e.sources FROM r JOIN delivery_log e
             ON e.device_num = r.device_num AND e.delivery_status = '03' AND e.ct <= r.ct),
     s AS (SELECT id, sources, 1.0::DOUBLE / count(*) OVER (PARTITION BY id) AS credit FROM a),
     u AS (SELECT sources, 1 AS closed, 0 AS assisted, 0.0::DOUBLE AS credit FROM r
           UNION ALL SELECT sources, 0, 1, credit FROM s)
SELECT sources, CAST(sum(closed) AS BIGINT) AS closed, CAST(sum(assisted) AS BIGINT) AS assisted, sum(credit) AS credit
FROM u GROUP BY sources
"""

SOURCE_AUDIENCE_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT sources, device_num FROM delivery_log
           WHERE delivery_status = '01' AND sources IS NOT NULL AND device_num <> ''),
     n AS (SELECT sources, count(*) AS devices FROM d GROUP BY sources),
     p AS (SELECT a.sources AS source_a, b.sources AS source_b, count(*) AS shared
           FROM d a JOIN d b ON a.device_num = b.device_num AND a.sources < b.sources GROUP BY 1, 2)
SELECT source_a, source_b, x.devices AS devices_a, y.devices AS devices_b, shared,
       shared / (x.devices + y.devices - shared)::DOUBLE AS overlap
FROM p JOIN n x ON x.sources = source_a JOIN n y ON y.sources = source_b
"""

TARGETING_VERSION_EFFECT_SQL = f"""
WITH r AS (SELECT DISTINCT {payload_key_sql("model_code")} AS model_code, {payload_key_sql("model_version")} AS model_version, delivery_session
           FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '01')),
     v AS (SELECT model_code, model_version, count(*) AS sessions, count(c.delivery_session) AS clicked
           FROM r LEFT JOIN (SELECT DISTINCT delivery_session FROM delivery_log WHERE delivery_status = '04') c USING (delivery_session)
           WHERE model_code <> '' AND regexp_full_match(model_version, '[0-9]+([.][0-9]+)*') GROUP BY ALL),
     o AS (SELECT *, row_number() OVER (PARTITION BY model_code
                     ORDER BY list_transform(string_split(model_version, '.'), lambda x: CAST(x AS HUGEINT)), model_version) AS k FROM v),
     b AS (SELECT a.*, p.model_version AS previous_version, p.sessions AS m, p.clicked AS d, (a.clicked + p.clicked) / (a.sessions + p.sessions) AS p
           FROM o a LEFT JOIN o p ON a.model_code = p.model_code AND a.k = p.k + 1)
SELECT model_code, model_version, sessions, clicked, clicked / sessions AS click_rate, previous_version,
       CASE WHEN p > 0 AND p < 1 THEN (clicked / sessions - d / m) / sqrt(p * (1 - p) * (1 / sessions + 1 / m)) END AS z FROM b
"""
