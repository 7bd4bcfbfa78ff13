"""Jobs that maintain tables over time: loads, redeliveries, dedup, profiles, sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwarehouse import schema as S
from adwarehouse.functions.bands import age_band
from adwarehouse.operators import approx, quality, subjects, timelines
from adwarehouse.operators.devices import canonical_device
from adwarehouse.plans import jobs
from adwarehouse.plans.warehouse import SUBJECT_TABLES, Warehouse
from adwarehouse.sources import tables
from adwarehouse.sources.log import is_load_day, split_valid


def load_raw_log(wh: Warehouse, log: DataFrame, quarantine_key: str = "quarantine") -> DataFrame:
    """Load log rows into the warehouse raw table, quarantining invalid ones.

    A row is rejected with reason 'stage' (stage code NULL or not exactly
    00..06) or else 'day' (load day not a calendar yyyyMMdd). Accepted rows
    go on unchanged. Returns rejected and loaded counts per (day, reason).
    """
    found = log.select(S.DAY).distinct().select(S.DAY, is_load_day()).collect()
    days = [day for day, _ in found]
    accepted, rejected = split_valid(log, [day for day, valid in found if valid])
    q_schema = T.StructType(S.LOG_SCHEMA.fields[:-1] + [T.StructField("reason", T.StringType()),
                                                        S.LOG_SCHEMA.fields[-1]])
    qname = wh.table(quarantine_key, q_schema)
    tables.overwrite_days(rejected, qname, days)
    tables.overwrite_days(accepted, wh.table("raw_log"), days)
    rej_counts = rejected.groupBy(S.DAY, "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rejected"))
    loaded = accepted.groupBy(S.DAY).agg(F.count(F.lit(1)).cast("bigint").alias("loaded"))
    return rej_counts.join(loaded, S.DAY, "left").select(
        S.DAY, "reason", "rejected", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"))


def restate_redelivered_days(wh: Warehouse, redelivery: DataFrame,
                             as_of_year: int | None = None) -> DataFrame:
    """Replace whole load days in the raw table with a redelivery and rebuild
    the four subjects and both marts for those days only.

    The redelivered days are found from the redelivery (a short list, one
    entry per day). Rerunning the same redelivery changes nothing. Returns
    the source mart over all days.
    """
    days = sorted(r[0] for r in redelivery.select(S.DAY).distinct().collect())
    if not days:
        return wh.read("customer_sources")
    dayset = jobs.DaySet(days=days)
    tables.overwrite_days(redelivery.select(*S.LOG_COLUMNS), wh.table("raw_log"),
                          requested_days=days)
    raw = wh.read("raw_log")
    jobs.write_subjects(wh, raw, dayset, SUBJECT_TABLES, as_of_year)
    jobs.refresh_marts(wh, dayset)
    return wh.read("customer_sources")


def is_device_among(devices: list[str]) -> Column:
    """Whether a row's device is one of ``devices``, by :func:`canonical_device`; blank ids never are.

    Small letters of any script are compared first, as that is much cheaper and rules out nearly every row.
    """
    small = lambda device: F.lower(F.btrim(device, F.lit(" \t\n\v\f\r")))
    given, own = [F.lit(d) for d in devices if d], canonical_device(S.DEVICE)
    return F.coalesce(small(F.col(S.DEVICE)).isin([small(d) for d in given]) & (own != "") & own.isin([canonical_device(d) for d in given]), F.lit(False))


def erase_devices(wh: Warehouse, devices: list[str]) -> DataFrame:
    """Erase devices from every table of the warehouse that names devices; returns the source mart.

    Ids match whatever the case of their letters and the white space around
    them; blank ids match nothing. Only days that hold a listed device are
    rewritten, and both marts for them; tables kept in versions lose the older
    ones too. The raw log goes last: until then it shows which days are
    concerned, so a run that stopped part way can simply be repeated.
    """
    spark = wh.spark
    listed = is_device_among(devices)
    days_of = lambda rows: sorted(r[0] for r in rows.where(listed).select(S.DAY).distinct().collect())
    raw = wh.read("raw_log")
    days = days_of(raw)
    for key in SUBJECT_TABLES:
        wh.table(key)  # tables of an earlier application become known to this one
    for key in sorted({t.name for t in spark.catalog.listTables(wh.database) if not t.isTemporary} - {"raw_log"}):
        name = wh.name(key)
        rows = spark.table(name)
        if S.DEVICE not in rows.columns:
            continue
        if tables.VERSION in rows.columns:
            if not rows.where(listed).isEmpty():
                tables.write_version(tables.read_latest(spark, name).where(~listed), name, keep_previous=False)
        elif held := days_of(rows):
            tables.overwrite_days(rows.where(F.col(S.DAY).isin(held) & ~listed), name, held, spread=False)
    if days:
        dayset = jobs.DaySet(days=days)
        jobs.refresh_marts(wh, dayset)
        tables.overwrite_days(dayset.apply(raw).where(~listed), wh.table("raw_log"), days, spread=False)
    return wh.read("customer_sources")


def repair_raw_log(wh: Warehouse, log: DataFrame, table_key: str = "raw_log_repaired",
                   quarantine_key: str = "repair_quarantine") -> DataFrame:
    """Write a cleaned log and return it; rows whose stage stays unknown go to quarantine as delivered.

    Stage codes lose surrounding white space and get their leading zero,
    device ids and sources lose white space and capitals (blank ones become
    NULL), and rows that are then equal are kept once. Replaces the days that
    ``log`` holds.
    """
    stage = F.regexp_replace(F.regexp_replace(S.STATUS, r"^\s+|\s+$", ""), r"^([0-9])$", "0$1")
    known = F.coalesce(stage.isin(S.KNOWN_STAGES), F.lit(False))
    repaired = log.where(known).withColumns({
        S.STATUS: stage, **{c: F.nullif(canonical_device(c), F.lit("")) for c in (S.DEVICE, "sources")}})
    days = [r[0] for r in log.select(S.DAY).distinct().collect()]
    tables.overwrite_days(log.where(~known), wh.table(quarantine_key, S.LOG_SCHEMA), days)
    tables.overwrite_days(repaired.select(*S.LOG_COLUMNS).distinct(), wh.table(table_key, S.LOG_SCHEMA), days)
    return wh.read(table_key)


STATE = ["device_type", "area_code", "age_range", "gender"]
STATE_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c == "gender" else T.StringType())
                             for c in [S.DEVICE, *STATE, S.DAY]])
HISTORY_SCHEMA = T.StructType([*STATE_SCHEMA.fields[:-1], T.StructField("valid_from", T.StringType()),
                               T.StructField("valid_to", T.StringType()), T.StructField("days", T.LongType())])


def merge_device_history(wh: Warehouse, customer_rows: DataFrame, days: list[str] | None = None,
                         table_key: str = "device_history") -> DataFrame:
    """Merge customer rows (with ``exts``) into the table of what each device was, from which day to which.

    A version ends on the device's first day with another state. One state per
    device and day is stored by day, and versions are formed from those, so
    days may come again or in any order. ``days`` names days to replace even
    if they have no rows now.
    """
    rows = customer_rows.where(F.col(S.DEVICE) != "").withColumn("age_range", age_band("age"))
    latest = F.max_by(F.struct(*STATE), F.struct("ct", S.SESSION, "exts", "device_type"))
    states = rows.groupBy(S.DEVICE, S.DAY).agg(latest.alias("state")).select(S.DEVICE, "state.*", S.DAY)
    daily = f"{table_key}_days"
    tables.overwrite_days(states, wh.table(daily, STATE_SCHEMA), days)
    name = wh.table(table_key, T.StructType(HISTORY_SCHEMA.fields + [VERSION_FIELD]), partition_by=tables.VERSION)
    tables.write_version(state_versions(wh.read(daily)), name)
    return tables.read_latest(wh.spark, name)


def state_versions(states: DataFrame) -> DataFrame:
    """Longest runs of days with equal states, given one state per device and day."""
    by_day = Window.partitionBy(S.DEVICE).orderBy(S.DAY)
    state = F.struct(*STATE)
    starts = (F.row_number().over(by_day) == 1) | ~state.eqNullSafe(F.lag(state).over(by_day))
    runs = (states.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(by_day))
            .groupBy(S.DEVICE, "run").agg(F.first(state).alias("state"), F.min(S.DAY).alias("valid_from"), F.count(F.lit(1)).alias("days")))
    next_from = F.lead("valid_from").over(Window.partitionBy(S.DEVICE).orderBy("run"))
    return runs.select(S.DEVICE, "state.*", "valid_from", next_from.alias("valid_to"), "days")


def dedup_raw_log(wh: Warehouse, log: DataFrame, table_key: str = "raw_log_dedup",
                  days: list[str] | None = None) -> DataFrame:
    """Write each distinct log row once with its number of copies, replacing only
    the days processed; returns the written rows of those days."""
    rows = log if days is None else log.where(F.col(S.DAY).isin(days))
    out = quality.distinct_rows(rows)
    tables.overwrite_days(out, wh.table(table_key, out.schema), days)
    written = wh.read(table_key)
    return written if days is None else written.where(F.col(S.DAY).isin(days))


PROFILE_SCHEMA = T.StructType([
    T.StructField(S.DEVICE, T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("channels", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("first_day", T.StringType()),
    T.StructField("last_day", T.StringType()),
    T.StructField("days", T.LongType()),
    T.StructField("seen_days", T.ArrayType(T.StringType())),
    T.StructField("_order", T.StructType([
        T.StructField(S.DAY, T.StringType()), T.StructField("ct", T.LongType()),
        T.StructField(S.SESSION, T.StringType()), T.StructField("exts", T.StringType())])),
])
VERSION_FIELD = T.StructField(tables.VERSION, T.IntegerType())
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields if f.name not in ("seen_days", "_order")]
_ATTRS = ["sources", "channels", "device_type", "area_code", "age_range", "gender"]


def _day_profiles(customer_rows: DataFrame) -> DataFrame:
    """Per device: the latest attributes by (day, ct, session, payload), of equal ones the greatest, and the days seen."""
    c = (customer_rows.where(F.col(S.DEVICE).isNotNull() & (F.col(S.DEVICE) != ""))
         .withColumn("age_range", age_band("age")))
    order = F.struct(F.col(S.DAY), F.col("ct"), F.col(S.SESSION), F.col("exts"))
    attrs = F.struct(*[F.col(a) for a in _ATTRS])
    return c.groupBy(S.DEVICE).agg(
        F.max_by(attrs, F.struct(order, attrs)).alias("_a"), F.max(order).alias("_order"),
        F.array_sort(F.collect_set(S.DAY)).alias("seen_days"))


def merge_device_profiles(wh: Warehouse, customer_rows: DataFrame,
                          table_key: str = "device_profile") -> None:
    """Merge customer rows (with ``exts``) into the device profile table.

    New devices are inserted, known ones updated: the latest row wins by
    (day, ct, session, payload), first and last days widen, and seen days are
    kept as a set, so merging a day twice or days out of order gives the
    same table.
    """
    merge_day_profiles(wh, _day_profiles(customer_rows), table_key)


def merge_day_profiles(wh: Warehouse, day_profiles: DataFrame,
                       table_key: str = "device_profile") -> None:
    """Merge per-device summaries (``device_num, _a, _order, seen_days``) into the table.

    The result is a new version of the table; readers see the old one until it is complete.
    """
    name = wh.table(table_key, T.StructType(PROFILE_SCHEMA.fields + [VERSION_FIELD]), partition_by=tables.VERSION)
    old = tables.read_latest(wh.spark, name)
    both = old.select(
        S.DEVICE, F.struct(*[F.col(a) for a in _ATTRS]).alias("_a"), "_order", "seen_days"
    ).unionByName(day_profiles.select(S.DEVICE, "_a", "_order", "seen_days"))
    merged = both.groupBy(S.DEVICE).agg(
        F.max_by("_a", F.struct("_order", "_a")).alias("_a"), F.max("_order").alias("_order"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_days")))).alias("seen_days"))
    out = merged.select(
        S.DEVICE, *[F.col(f"_a.{a}").alias(a) for a in _ATTRS],
        F.element_at("seen_days", 1).alias("first_day"),
        F.element_at("seen_days", -1).alias("last_day"),
        F.size("seen_days").cast("bigint").alias("days"),
        "seen_days", "_order")
    tables.write_version(out, name)


def store_device_visits(wh: Warehouse, log: DataFrame, table_key: str = "device_visits") -> DataFrame:
    """Build the visits of all devices anew, as late rows may join visits of any age, and store them as a whole."""
    visits = timelines.device_visits(log)
    name = wh.table(table_key, T.StructType([*visits.schema.fields, VERSION_FIELD]), partition_by=tables.VERSION)
    tables.write_version(visits, name)
    return tables.read_latest(wh.spark, name)


def customer_rows_with_payload(log: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Customer subject rows that keep the payload text (it breaks ordering ties)."""
    return subjects.customer_projection(subjects.of_stage(log, S.CUSTOMER), as_of_year, keep=["exts"])


def build_device_profiles(wh: Warehouse, log: DataFrame, as_of_year: int | None = None,
                          table_key: str = "device_profile") -> DataFrame:
    """Merge the customer rows of all their days into the profile table, which is rewritten once."""
    merge_device_profiles(wh, customer_rows_with_payload(log, as_of_year), table_key)
    return device_profiles(wh, table_key)


def device_profiles(wh: Warehouse, table_key: str = "device_profile") -> DataFrame:
    return tables.read_latest(wh.spark, wh.name(table_key)).select(*PROFILE_COLUMNS)


def store_daily_sketches(wh: Warehouse, log: DataFrame, days: list[str] | None = None,
                         table_key: str = "reach_sketches") -> None:
    """Compute (or recompute) the daily reach sketches of the given days and store them."""
    rows = log if days is None else log.where(F.col(S.DAY).isin(days))
    out = approx.daily_reach_sketches(rows).select("sources", "sketch", "devices", S.DAY)
    tables.overwrite_days(out, wh.table(table_key, out.schema), days)


def period_reach_from_store(wh: Warehouse, table_key: str = "reach_sketches") -> DataFrame:
    return approx.period_reach(wh.read(table_key))


# Expected results as DuckDB SQL over views named delivery_log and delivery_log_redo.
RESTATED_SOURCE_MART_SQL = """
WITH effective AS (
  SELECT * FROM delivery_log WHERE bdp_day NOT IN (SELECT DISTINCT bdp_day FROM delivery_log_redo)
  UNION ALL SELECT * FROM delivery_log_redo)
SELECT sources, channels, device_type, CAST(count(DISTINCT device_num) AS BIGINT) AS user_count,
       CAST(count(device_num) AS BIGINT) AS total_count, bdp_day
FROM effective WHERE delivery_status = '01' GROUP BY bdp_day, sources, channels, device_type
"""

LOAD_VALIDATION_SQL = """
WITH t AS (
  SELECT bdp_day,
         CASE WHEN delivery_status IS NULL OR delivery_status NOT IN ('00', '01', '02', '03', '04', '05', '06')
              THEN 'stage'
              WHEN NOT regexp_full_match(bdp_day, '[0-9]{8}') OR try_strptime(bdp_day, '%Y%m%d') IS NULL
              THEN 'day' END AS reason
  FROM delivery_log),
     l AS (SELECT bdp_day, count(*) FILTER (WHERE reason IS NULL) AS loaded FROM t GROUP BY bdp_day)
SELECT t.bdp_day, reason, CAST(count(*) AS BIGINT) AS rejected, CAST(any_value(l.loaded) AS BIGINT) AS loaded
FROM t JOIN l USING (bdp_day) WHERE reason IS NOT NULL GROUP BY t.bdp_day, reason
"""

DEVICE_PROFILES_SQL = f"""
WITH c AS (SELECT *, {subjects.AGE_BAND_CASE_SQL} AS age_range
           FROM ({subjects.customer_rows_sql(2026, keep_payload=True)})
           WHERE device_num IS NOT NULL AND device_num <> ''),
     p AS (SELECT device_num,
                  arg_max({{'sources': sources, 'channels': channels, 'device_type': device_type,
                           'area_code': area_code, 'age_range': age_range, 'gender': gender}},
                          {{'d': bdp_day, 'c': coalesce(ct, -9223372036854775807), 's': delivery_session,
                           'e': coalesce(exts, ''), 'o': coalesce(sources, ''), 'h': coalesce(channels, ''),
                           't': coalesce(device_type, '')}}) AS a,
                  min(bdp_day) AS first_day, max(bdp_day) AS last_day,
                  CAST(count(DISTINCT bdp_day) AS BIGINT) AS days
           FROM c GROUP BY device_num)
SELECT device_num, a.sources, a.channels, a.device_type, a.area_code, a.age_range, a.gender,
       first_day, last_day, days
FROM p
"""

_CLEAN = r"nullif(translate(regexp_replace({0}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
REPAIRED_LOG_SQL = f"""
WITH r AS (SELECT * REPLACE (
             regexp_replace({_CLEAN.format('delivery_status')}, '^([0-9])$', '0\\1') AS delivery_status,
             {_CLEAN.format('device_num')} AS device_num, {_CLEAN.format('sources')} AS sources)
           FROM delivery_log)
SELECT DISTINCT * FROM r WHERE delivery_status IN ('00', '01', '02', '03', '04', '05', '06')
"""

DEVICE_HISTORY_SQL = f"""
WITH c AS (SELECT *, {subjects.AGE_BAND_CASE_SQL} AS age_range
           FROM ({subjects.customer_rows_sql(2026, keep_payload=True)}) WHERE device_num <> ''),
     l AS (SELECT *, row_number() OVER (PARTITION BY device_num, bdp_day ORDER BY ct DESC NULLS LAST, delivery_session DESC,
                                        exts DESC NULLS LAST, device_type DESC NULLS LAST) AS place FROM c),
     s AS (SELECT device_num, bdp_day, {{'t': device_type, 'a': area_code, 'r': age_range, 'g': gender}} AS state
           FROM l WHERE place = 1),
     m AS (SELECT *, CASE WHEN state IS NOT DISTINCT FROM lag(state) OVER (PARTITION BY device_num ORDER BY bdp_day)
                          THEN 0 ELSE 1 END AS starts FROM s),
     g AS (SELECT *, sum(starts) OVER (PARTITION BY device_num ORDER BY bdp_day) AS run FROM m),
     v AS (SELECT device_num, run, any_value(state) AS state, min(bdp_day) AS valid_from, count(*) AS days FROM g GROUP BY device_num, run)
SELECT device_num, state.t AS device_type, state.a AS area_code, state.r AS age_range, state.g AS gender, valid_from,
       lead(valid_from) OVER (PARTITION BY device_num ORDER BY run) AS valid_to, days
FROM v
"""

ERASED_SOURCE_MART_SQL = """
SELECT sources, channels, device_type, CAST(count(DISTINCT device_num) AS BIGINT) AS user_count,
       CAST(count(device_num) AS BIGINT) AS total_count, bdp_day
FROM delivery_log
WHERE delivery_status = '01'
  AND lower(regexp_replace(coalesce(device_num, ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) <> 'a7f30c5e91d2b468'
GROUP BY bdp_day, sources, channels, device_type
"""
