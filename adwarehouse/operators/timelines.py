"""Reports that need events in the order of time: visits, last exposures, open sessions, waiting times, source credit.

One device carries a tenth of all rows and one source a third, so no device or
source is ever sorted in one piece. Events are ordered within short stretches
of time first; what a stretch hands on to the next is one row, and only those
rows are put in order over the whole period.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.functions.clock import DAY_MS, HOUR_MS, LOCAL_OFFSET_MS, local_day
from adwarehouse.functions.payload import payload_field
from adwarehouse.operators.subjects import PAYLOAD_TEXT_SQL, payload_key_sql
from adwarehouse.schema import CLICK, CUSTOMER, DEVICE, EXPOSURE, REGISTER, SESSION, STATUS

VISIT_PAUSE_MS = 1_800_000
MINUTE_MS = 60_000


def _any(condition: Column, name: str) -> Column:
    return F.coalesce(F.bool_or(condition), F.lit(False)).alias(name)


def device_visits(log: DataFrame, pause_ms: int = VISIT_PAUSE_MS) -> DataFrame:
    """Runs of a device's activity without a pause of ``pause_ms``, whatever the session, source or load day.

    Rows without a device or time are left out. ``entry_sources`` is the source
    of the first row; of several at that time NULL comes first, then the least text.
    """
    # Rows in one stretch as long as the pause can't be parted by one.
    stretch = F.floor(F.col("ct") / pause_ms).alias("stretch")
    parts = log.where(f"ct is not null and {DEVICE} <> ''").groupBy(DEVICE, stretch, SESSION).agg(
        F.min(F.struct("ct", "sources")).alias("first"), F.max("ct").alias("last"),
        _any(F.col(STATUS) == CLICK, "clicked"), _any(F.col(STATUS) == REGISTER, "registered"))
    order = Window.partitionBy(DEVICE).orderBy("stretch")
    spans = parts.groupBy(DEVICE, "stretch").agg(F.min("first.ct").alias("from"), F.max("last").alias("until"))
    spans = spans.withColumn("pause", F.col("from") - F.lag("until").over(order))
    begins = F.when(F.col("pause").isNull() | (F.col("pause") >= pause_ms), F.col("from"))
    spans = spans.select(DEVICE, "stretch", F.last(begins, ignorenulls=True).over(order).alias("started_ct"))
    return parts.join(spans, [DEVICE, "stretch"]).groupBy(DEVICE, "started_ct").agg(
        F.max("last").alias("ended_ct"), F.count_distinct(SESSION).alias("sessions"), F.min("first")["sources"].alias("entry_sources"),
        F.bool_or("clicked").alias("clicked"), F.bool_or("registered").alias("registered"))


def with_last(events: DataFrame, order: list[str], value: str, name: str, itself: bool) -> DataFrame:
    """Adds to each event of a device the latest non-NULL ``value`` before it, or up to it when ``itself`` is set.

    ``order`` begins with the event time and decides between all events of a
    device that differ. Devices must not be NULL.
    """
    events = events.withColumn("hour", F.floor(F.col(order[0]) / HOUR_MS))
    within = Window.partitionBy(DEVICE, "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    before = Window.partitionBy(DEVICE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("value"))))
    hours = events.groupBy(DEVICE, "hour").agg(last.alias("last"))
    hours = hours.select(DEVICE, "hour", F.last("last", ignorenulls=True).over(before)["value"].alias("handed_on"))
    found = events.withColumn(name, F.last(value, ignorenulls=True).over(within)).join(hours, [DEVICE, "hour"])
    return found.withColumn(name, F.coalesce(name, "handed_on")).drop("hour", "handed_on")


def last_exposure_before_click(log: DataFrame) -> DataFrame:
    """For each distinct click, the last exposure of its device up to then, in any session and on any load day.

    Of exposures at the same time the one with the greatest session, then the
    greatest creative, is taken (NULL is least). Clicks without a device or
    time have none.
    """
    clicks = log.where(F.col(STATUS) == CLICK).select(DEVICE, SESSION, F.col("ct").alias("click_ct")).distinct()
    placed = F.coalesce((F.col(DEVICE) != "") & F.col("click_ct").isNotNull(), F.lit(False))
    shown = (log.where((F.col(STATUS) == EXPOSURE) & F.col("ct").isNotNull() & (F.col(DEVICE) != ""))
             .groupBy(DEVICE, "ct").agg(F.max(F.struct("ct", SESSION, payload_field("matter_id").alias("matter_id"))).alias("exposure")))
    nothing = F.lit(None).cast(shown.schema["exposure"].dataType)
    events = shown.select(DEVICE, "ct", F.lit(0).alias("kind"), F.lit(None).cast("string").alias(SESSION), "exposure").union(
        clicks.where(placed).select(DEVICE, F.col("click_ct"), F.lit(1), SESSION, nothing))
    matched = with_last(events, ["ct", "kind", SESSION], "exposure", "found", itself=True).where("kind = 1")
    rows = matched.select(DEVICE, SESSION, F.col("ct").alias("click_ct"), "found").union(clicks.where(~placed).withColumn("found", nothing))
    return rows.select(DEVICE, SESSION, "click_ct", F.col("found")[SESSION].alias("exposure_session"),
                       F.col("found.ct").alias("exposure_ct"), F.col("found.matter_id").alias("exposure_matter_id"))


def open_sessions_peak(log: DataFrame) -> DataFrame:
    """Per source and local day, the most sessions open at one millisecond, the first such time, and the sessions opened.

    A session is open in a source from its first to its last event there.
    """
    spans = log.where("ct is not null").groupBy("sources", SESSION).agg(F.min("ct").alias("from"), F.max("ct").alias("until"))
    change = lambda at, by, opened: F.struct(at.cast("bigint").alias("at"), F.lit(by).alias("by"), F.lit(opened).alias("opened"))
    day = lambda ct: F.floor((F.col(ct) + LOCAL_OFFSET_MS) / DAY_MS)
    # A session open at midnight counts on the new day from its first moment.
    midnights = F.when(day("until") > day("from"), F.sequence(day("from") + 1, day("until"))).otherwise(F.array().cast("array<bigint>"))
    changes = F.concat(F.array(change(F.col("from"), 1, 1), change(F.col("until") + 1, -1, 0)),
                       F.transform(midnights, lambda d: change(d * DAY_MS - LOCAL_OFFSET_MS, 0, 0)))
    moments = spans.select("sources", F.inline(changes)).groupBy("sources", "at").agg(F.sum("by").alias("by"), F.sum("opened").alias("opened"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    before = Window.partitionBy("sources").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("sources", "hour").agg(F.sum("by").alias("by")).select(
        F.col("sources").alias("source"), F.col("hour").alias("from_hour"), F.coalesce(F.sum("by").over(before), F.lit(0)).alias("handed_on"))
    within = Window.partitionBy("sources", "hour").orderBy("at")
    running = moments.withColumn("open", F.sum("by").over(within)).join(
        hours, F.col("sources").eqNullSafe(F.col("source")) & (F.col("hour") == F.col("from_hour")))
    most = F.max(F.struct((F.col("open") + F.col("handed_on")).alias("open"), (-F.col("at")).alias("at")))
    return (running.groupBy("sources", local_day("at").alias("event_day")).agg(most.alias("most"), F.sum("opened").alias("opened"))
            .where("most.open > 0").select("sources", "event_day", F.col("most.open").alias("peak"), (-F.col("most.at")).alias("peak_ct"), "opened"))


def time_to_registration(log: DataFrame) -> DataFrame:
    """Per source, the share of target-customer sessions still unregistered after each number of minutes.

    Sessions that don't register are watched until the log ends and count as
    at risk until then, so recent sessions don't lower the share.
    """
    end = log.agg(F.max("ct")).first()[0]
    starts = (log.where((F.col(STATUS) == CUSTOMER) & F.col("ct").isNotNull()).groupBy(SESSION)
              .agg(F.min(F.struct("ct", "sources")).alias("start")))
    registered = log.where(F.col(STATUS) == REGISTER).select(F.col(SESSION).alias("session"), F.col("ct").alias("at")).distinct()
    waits = (starts.join(registered, (F.col(SESSION) == F.col("session")) & (F.col("at") >= F.col("start.ct")), "left")
             .groupBy(SESSION, "start").agg(F.min("at").alias("at")))
    minutes = F.floor((F.coalesce("at", F.lit(end)) - F.col("start.ct")) / MINUTE_MS).cast("bigint")
    # From here on there is one row per source and minute, however many sessions there are.
    counts = waits.groupBy(F.col("start.sources").alias("sources"), minutes.alias("minutes")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("at").alias("registered"))
    by_source = Window.partitionBy("sources")
    counts = counts.withColumn("at_risk", F.sum("sessions").over(by_source.orderBy(F.desc("minutes"))))
    share = F.product(1 - F.col("registered") / F.col("at_risk")).over(by_source.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("unregistered_share", share).where("registered > 0").select("sources", "minutes", "at_risk", "registered", "unregistered_share")


def click_rate_by_frequency(log: DataFrame) -> DataFrame:
    """How many devices were shown an nth session, and how many of these sessions were clicked.

    Sessions count in the order of their first exposure on the device, ties by session.
    """
    shown = (log.where((F.col(STATUS) == EXPOSURE) & F.col("ct").isNotNull() & (F.col(DEVICE) != ""))
             .groupBy(DEVICE, SESSION).agg(F.min("ct").alias("ct")).withColumn("hour", F.floor(F.col("ct") / HOUR_MS)))
    before = Window.partitionBy(DEVICE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = shown.groupBy(DEVICE, "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.select(DEVICE, "hour", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(DEVICE, "hour").orderBy("ct", SESSION))
    clicked = log.where(F.col(STATUS) == CLICK).select(SESSION).distinct().withColumn("clicked", F.lit(True))
    numbered = shown.withColumn("place", place).join(hours, [DEVICE, "hour"]).join(clicked, SESSION, "left")
    return (numbered.groupBy((F.col("earlier") + F.col("place")).alias("nth"))
            .agg(F.count(F.lit(1)).alias("devices"), F.count("clicked").alias("clicked"))
            .withColumn("click_rate", F.col("clicked") / F.col("devices")))


def source_transitions(log: DataFrame) -> DataFrame:
    """How often devices go from one place to the next on their way to a registration or to nothing.

    Columns ``origin`` (a source, NULL for the start), ``outcome`` (``source``, ``registration`` or ``nothing``),
    ``target`` (a source) and ``steps``. A registration ends a path, and the
    device starts anew; registrations without an exposure since the last one are left out.
    """
    known = log.where(f"ct is not null and {DEVICE} <> ''")
    shown = known.where((F.col(STATUS) == EXPOSURE) & F.col("sources").isNotNull()).select(DEVICE, "ct", F.lit(0).alias("kind"), "sources").distinct()
    ends = known.where((F.col(STATUS) == REGISTER) & F.col(SESSION).isNotNull()).select(DEVICE, "ct").distinct()
    events = shown.union(ends.select(DEVICE, "ct", F.lit(1), F.lit(None).cast("string")))
    events = events.withColumn("place", F.struct("kind", "sources"))
    origin = F.when(F.col("before.kind") == 0, F.col("before.sources"))
    steps = with_last(events, ["ct", "kind", "sources"], "place", "before", itself=False).where("kind = 0 or before.kind = 0").select(
        origin.alias("origin"), F.when(F.col("kind") == 0, "source").otherwise("registration").alias("outcome"), F.col("sources").alias("target"))
    last = events.groupBy(DEVICE).agg(F.max(F.struct("ct", "kind", "sources")).alias("last")).where("last.kind = 0")
    steps = steps.union(last.select("last.sources", F.lit("nothing"), F.lit(None).cast("string")))
    return steps.groupBy("origin", "outcome", "target").agg(F.count(F.lit(1)).alias("steps"))


def source_removal_credit(log: DataFrame) -> DataFrame:
    """Share the registrations among sources by what would be lost without each.

    A random walk over the sources takes each next place as often as devices
    do. Removing a source loses the walks that come by it and would have ended
    in a registration from there. Only counts between pairs of sources reach
    the driver, so the sources must be few enough to list.
    """
    spark, steps = log.sparkSession, source_transitions(log).collect()
    names = sorted({s.target for s in steps if s.outcome == "source"})
    place = {name: k for k, name in enumerate(names)} | {None: len(names)}
    moves, wins = np.zeros((len(names) + 1, len(names))), np.zeros(len(names) + 1)
    total = np.zeros(len(names) + 1)
    for s in steps:
        total[place[s.origin]] += s.steps
        if s.outcome == "source":
            moves[place[s.origin], place[s.target]] += s.steps
        elif s.outcome == "registration":
            wins[place[s.origin]] += s.steps
    rows = []
    if wins.sum():
        moves, chance = moves / total[:, None], wins / total
        visits = np.linalg.inv(np.eye(len(names)) - moves[:-1])  # expected visits to each source from each source
        from_source = visits @ chance[:-1]
        reached = moves[-1] @ visits / np.diag(visits)
        effect = reached * from_source / (moves[-1] @ from_source)
        rows = [(name, float(e), float(e / effect.sum() * wins.sum())) for name, e in zip(names, effect)]
    return spark.createDataFrame(rows, "sources string, removal_effect double, credit double")


# Expected results as DuckDB SQL over a view named delivery_log.
DEVICE_VISITS_SQL = """
WITH r AS (SELECT *, lag(ct) OVER (PARTITION BY device_num ORDER BY ct) AS before
           FROM delivery_log WHERE ct IS NOT NULL AND device_num <> ''),
     v AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ct - before >= 1800000)
                     OVER (PARTITION BY device_num ORDER BY ct) AS visit FROM r)
SELECT device_num, min(ct) AS started_ct, max(ct) AS ended_ct, count(DISTINCT delivery_session) AS sessions,
       first(sources ORDER BY ct, sources NULLS FIRST) AS entry_sources,
       coalesce(bool_or(delivery_status = '04'), false) AS clicked, coalesce(bool_or(delivery_status = '06'), false) AS registered
FROM v GROUP BY device_num, visit
"""

OPEN_SESSIONS_PEAK_SQL = """
WITH s AS (SELECT sources, delivery_session, min(ct) AS a, max(ct) AS b FROM delivery_log WHERE ct IS NOT NULL GROUP BY ALL),
     d AS (SELECT *, unnest(range((a + 28800000) // 86400000, (b + 28800000) // 86400000 + 1)) AS day FROM s),
     p AS (SELECT *, greatest(a, day * 86400000 - 28800000) AS x FROM d),
     e AS (SELECT sources, day, x AS t, 1 AS n FROM p UNION ALL
           SELECT sources, day, b + 1, -1 FROM p WHERE (b + 1 + 28800000) // 86400000 = day),
     o AS (SELECT sources, day, t, sum(sum(n)) OVER (PARTITION BY sources, day ORDER BY t) AS open FROM e GROUP BY sources, day, t),
     c AS (SELECT sources, day, count(*) FILTER (WHERE a = x AND (a + 28800000) // 86400000 = day) AS opened FROM p GROUP BY ALL)
SELECT o.sources, strftime(DATE '1970-01-01' + CAST(o.day AS INTEGER), '%Y%m%d') AS event_day, CAST(max(open) AS BIGINT) AS peak,
       arg_min(t, (-open, t)) AS peak_ct, any_value(opened) AS opened
FROM o JOIN c ON o.sources IS NOT DISTINCT FROM c.sources AND o.day = c.day GROUP BY o.sources, o.day
"""

LAST_EXPOSURE_SQL = f"""
WITH c AS (SELECT DISTINCT device_num, delivery_session, ct AS click_ct FROM delivery_log WHERE delivery_status = '04'),
     e AS (SELECT DISTINCT device_num AS device, delivery_session AS exposure_session, ct AS exposure_ct, {payload_key_sql("matter_id")} AS exposure_matter_id
           FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '03' AND ct IS NOT NULL AND device_num <> ''))
SELECT c.*, exposure_session, exposure_ct, exposure_matter_id FROM c LEFT JOIN e ON device = device_num AND exposure_ct <= click_ct
QUALIFY row_number() OVER (PARTITION BY device_num, c.delivery_session, click_ct
                           ORDER BY exposure_ct DESC NULLS LAST, exposure_session DESC NULLS LAST, exposure_matter_id DESC NULLS LAST) = 1
"""

TIME_TO_REGISTRATION_SQL = """
WITH s AS (SELECT delivery_session, min(ct) AS a, first(sources ORDER BY ct, sources NULLS FIRST) AS sources
           FROM delivery_log WHERE delivery_status = '01' AND ct IS NOT NULL GROUP BY 1),
     r AS (SELECT s.*, (SELECT min(ct) FROM delivery_log l WHERE delivery_status = '06' AND l.delivery_session = s.delivery_session AND ct >= a) AS b FROM s),
     m AS (SELECT sources, b IS NOT NULL AS done, (coalesce(b, (SELECT max(ct) FROM delivery_log)) - a) // 60000 AS minutes FROM r),
     c AS (SELECT sources, minutes, count(*) AS n, count(*) FILTER (WHERE done) AS registered FROM m GROUP BY ALL),
     k AS (SELECT *, CAST(sum(n) OVER (PARTITION BY sources ORDER BY minutes DESC) AS BIGINT) AS at_risk FROM c)
SELECT sources, minutes, at_risk, registered, unregistered_share FROM (
    SELECT *, product(1 - registered / at_risk) OVER (PARTITION BY sources ORDER BY minutes) AS unregistered_share FROM k) WHERE registered > 0
"""

CLICK_RATE_BY_FREQUENCY_SQL = """
WITH s AS (SELECT device_num, delivery_session, min(ct) AS ct FROM delivery_log
           WHERE delivery_status = '03' AND ct IS NOT NULL AND device_num <> '' GROUP BY ALL),
     n AS (SELECT *, row_number() OVER (PARTITION BY device_num ORDER BY ct, delivery_session) AS nth FROM s)
SELECT nth, count(*) AS devices, count(c.delivery_session) AS clicked, count(c.delivery_session) / count(*) AS click_rate
FROM n LEFT JOIN (SELECT DISTINCT delivery_session FROM delivery_log WHERE delivery_status = '04') c USING (delivery_session) GROUP BY nth
"""
