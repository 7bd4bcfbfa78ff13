"""Structured Streaming jobs over the raw log.

Every job reads the log as a file stream with its declared schema, keeps
its progress in a checkpoint folder and writes tables that a restart
continues without loss or repeats:

* appends go through the file sink, whose commit log makes them exactly-once;
* exact distinct counts (which streaming state cannot keep) are built in
  ``foreachBatch`` from per-batch increments stored under their batch id, so
  a replayed batch overwrites its own increment instead of adding it twice,
  and only the keys a batch touched are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwarehouse import schema as S
from adwarehouse.functions.clock import day_date, local_date
from adwarehouse.operators import subjects
from adwarehouse.sources.tables import path_exists


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a file stream with its declared schema.

    ``path`` is a folder of log files (new files are picked up as they land)
    or a single file, which is then named through a one-entry glob.
    """
    reader = spark.readStream.schema(S.LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def _run(writer, available_now: bool = True):
    """Start a stream; with ``available_now`` process what is there and stop."""
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


SEEN_SCHEMA = "row_hash binary, bdp_day string, batch_id long"


# --- appends ---------------------------------------------------------------

def stream_customer_subject(spark: SparkSession, source: str, table: str, checkpoint: str,
                            as_of_year: int | None = None, available_now: bool = True) -> DataFrame:
    """Append the customer subject to ``table`` (partitioned by day) as rows arrive."""
    stream = subjects.dw_customer(read_log_stream(spark, source), as_of_year)
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy(S.DAY).outputMode("append").option("path", table), available_now)
    return _read_or_empty(spark, table, S.CUSTOMER_SCHEMA)


def stream_dedup_log(spark: SparkSession, source: str, table: str, checkpoint: str,
                     available_now: bool = True) -> DataFrame:
    """Pass each distinct whole row on once, whatever batches its copies arrive in.

    Copies share their load day, so a batch is only compared with the hashes
    of rows already seen on its own days. They are kept in the folder
    ``seen_rows`` of the checkpoint: no streaming state grows with the log, and a
    day's hashes can be removed once no more copies of it are awaited.
    """
    seen_path = f"{checkpoint}/seen_rows"
    row = F.to_json(F.struct(*S.LOG_COLUMNS))  # leaves out NULLs, so they differ from empty text

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("row_hash", F.unhex(F.sha2(row, 256))).dropDuplicates(["row_hash"]).persist()
        try:
            days = [r[0] for r in rows.select(S.DAY).distinct().collect()]
            # Hashes under the batch's own id are from an attempt that stopped; they and its rows are written again.
            seen = (_read_or_empty(batch.sparkSession, seen_path, SEEN_SCHEMA)
                    .where(F.col(S.DAY).isin(days) & (F.col("batch_id") != batch_id)).select(S.DAY, "row_hash"))
            new = rows.join(seen, [S.DAY, "row_hash"], "left_anti").persist()
            _write_increment(new.select(*S.LOG_COLUMNS), table, batch_id, S.DAY)
            _write_increment(new.select(S.DAY, "row_hash"), seen_path, batch_id, S.DAY)
            new.unpersist()
        finally:
            rows.unpersist()

    _run(read_log_stream(spark, source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)
    return _read_or_empty(spark, table, T.StructType([*S.LOG_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).drop("batch_id")


def stream_exposure_clicks(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True) -> DataFrame:
    """Append each pair of an exposure and a later click of the same session once, as soon as both have arrived.

    Both sides are reduced to distinct times per session and kept in state
    without a time limit, so either may come first and however late.
    """
    def times(stage: str, name: str) -> DataFrame:
        rows = subjects.of_stage(read_log_stream(spark, source), stage).where(F.col("ct").isNotNull())
        return rows.select(S.SESSION, F.col("ct").alias(name)).dropDuplicates()

    matches = (times(S.EXPOSURE, "exposure_ct").join(times(S.CLICK, "click_ct"), S.SESSION)
               .where("click_ct >= exposure_ct").withColumn("delay_ms", F.expr("click_ct - exposure_ct")))
    _run(matches.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").option("path", table), available_now)
    return _read_or_empty(spark, table, "delivery_session string, exposure_ct long, click_ct long, delay_ms long")


# --- exact aggregates from batch increments ---------------------------------

def _write_increment(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def _overwrite_days(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(S.DAY).parquet(path))


MART_INC_SCHEMA = "bdp_day string, sources string, channels string, device_type string, " \
                  "device_num string, events long, batch_id long"


def stream_customer_sources_mart(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 available_now: bool = True) -> DataFrame:
    """Keep the daily customer source mart up to date as log rows arrive.

    Each batch stores its (day, group, device) event counts as an increment
    and rewrites the mart days it touched from all increments of those days.
    Grouping is by load day, so late rows count on their day.
    """
    inc_path = f"{table}/_increments"
    mart_path = f"{table}/mart"
    dims = [S.DAY] + S.TRAFFIC_DIMS

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = subjects.of_stage(batch, S.CUSTOMER)
        inc = rows.groupBy(*dims, S.DEVICE).agg(F.count(S.DEVICE).alias("events"))
        _write_increment(inc, inc_path, batch_id, S.DAY)
        days = [r[0] for r in inc.select(S.DAY).distinct().collect()]
        if not days:
            return
        allinc = spark.read.schema(MART_INC_SCHEMA).parquet(inc_path).where(F.col(S.DAY).isin(days))
        dev = allinc.groupBy(*dims, S.DEVICE).agg(F.sum("events").alias("events"))
        mart = dev.groupBy(*dims).agg(
            F.count(S.DEVICE).cast("bigint").alias("user_count"),
            F.sum("events").cast("bigint").alias("total_count"))
        _overwrite_days(mart.select(*S.SOURCE_MART_COLUMNS), mart_path)

    _run(read_log_stream(spark, source).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint), available_now)
    return _read_or_empty(spark, mart_path, S.SOURCE_MART_SCHEMA).select(*S.SOURCE_MART_COLUMNS)


def stream_registrations(spark: SparkSession, source: str, table: str, checkpoint: str,
                         available_now: bool = True) -> DataFrame:
    """Append stage 06 rows to the register subject and keep running new-account counts per source."""
    register_path = f"{table}/register"
    inc_path = f"{table}/_increments"

    def apply(batch: DataFrame, batch_id: int) -> None:
        reg = subjects.dw_register(batch)
        (reg.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(S.DAY, "batch_id")
         .parquet(register_path))
        linked = reg.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        inc = linked.groupBy("sources", "user_id", S.SESSION).agg(F.count(F.lit(1)).alias("rows"))
        _write_increment(inc, inc_path, batch_id)

    _run(read_log_stream(spark, source).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint), available_now)
    return registration_counts(spark, table)


def registration_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current registrations, accounts and sessions per source: the sum over all batches."""
    schema = "sources string, user_id string, delivery_session string, rows long, batch_id long"
    return _read_or_empty(spark, f"{table}/_increments", schema).groupBy("sources").agg(
        F.sum("rows").cast("bigint").alias("registrations"),
        F.count_distinct("user_id").cast("bigint").alias("accounts"),
        F.count_distinct(S.SESSION).cast("bigint").alias("sessions"))


def register_rows(spark: SparkSession, table: str) -> DataFrame:
    """Register subject rows written by :func:`stream_registrations`."""
    path = f"{table}/register"
    schema = T.StructType(S.REGISTER_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return _read_or_empty(spark, path, schema).select(*S.REGISTER_COLUMNS)


# --- stateful streaming aggregates ------------------------------------------

def stream_late_row_monitor(spark: SparkSession, source: str, table: str, checkpoint: str,
                            available_now: bool = True) -> DataFrame:
    """Per load day: rows, rows loaded after their local event day, NULL event times
    and the largest lag, updated as rows arrive.

    A streaming aggregation keyed by the load day in update mode; each batch
    replaces the day partitions it updated.
    """
    lag = F.datediff(day_date(S.DAY), local_date("ct"))
    agg = read_log_stream(spark, source).groupBy(S.DAY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum((F.col("ct").isNotNull() & (lag > 0)).cast("int")).cast("bigint").alias("late"),
        F.sum(F.col("ct").isNull().cast("int")).cast("bigint").alias("null_ct"),
        F.max(F.when(F.col("ct").isNotNull(), F.greatest(lag, F.lit(0)))).alias("_max"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(S.DAY, "rows", "late", "null_ct",
                           F.coalesce("_max", F.lit(0)).cast("int").alias("max_lag_days"))
        _overwrite_days(out, table)

    _run(agg.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", checkpoint), available_now)
    return _read_or_empty(spark, table, "rows long, late long, null_ct long, max_lag_days int, bdp_day string") \
        .select(S.DAY, "rows", "late", "null_ct", "max_lag_days")


def stream_hourly_stage_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                               watermark: str = "45 days", available_now: bool = True) -> DataFrame:
    """Event-time hourly counts per known stage: rows and exact distinct devices.

    Windows are one UTC hour of ``ct``. Each batch stores its own (window,
    stage, device) counts under its batch id, and the result sums them, so no
    row is ever too late. The watermark only reports how far event time has
    come; no state depends on it.
    """
    events = (read_log_stream(spark, source)
              .where(F.col("ct").isNotNull() & F.col(S.STATUS).isin(S.KNOWN_STAGES))
              .withColumn("event_time", F.timestamp_millis("ct"))
              .withWatermark("event_time", watermark))
    path = f"{table}/_counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("event_time", "1 hour"), S.STATUS, S.DEVICE).agg(F.count(F.lit(1)).alias("rows"))
        _write_increment(counts.select(F.unix_millis(F.col("window.start")).alias("window_start"), S.STATUS, S.DEVICE, "rows"), path, batch_id)

    _run(events.writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint), available_now)
    return hourly_stage_counts_table(spark, table)


def hourly_stage_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly counts: the sum over all batches."""
    path = f"{table}/_counts"
    schema = "window_start long, delivery_status string, device_num string, rows long, batch_id long"
    counts = _read_or_empty(spark, path, schema).groupBy("window_start", S.STATUS, S.DEVICE).agg(F.sum("rows").alias("rows"))
    return counts.groupBy("window_start", S.STATUS).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(S.DEVICE).cast("bigint").alias("devices"))


# Expected final results as DuckDB SQL over a view named delivery_log.
STREAM_DEDUP_SQL = ("SELECT DISTINCT delivery_session, delivery_status, device_num, device_type, sources, "
                    "channels, exts, ct, bdp_day FROM delivery_log")

STREAM_LATE_ROWS_SQL = """
WITH t AS (SELECT bdp_day, ct,
                  date_diff('day', CAST(to_timestamp(floor((ct + 28800000) / 86400000) * 86400) AS DATE),
                            CAST(try_strptime(bdp_day, '%Y%m%d') AS DATE)) AS lag
           FROM delivery_log)
SELECT bdp_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ct IS NOT NULL AND lag > 0) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE ct IS NULL) AS BIGINT) AS null_ct,
       CAST(coalesce(max(CASE WHEN ct IS NOT NULL THEN greatest(lag, 0) END), 0) AS INTEGER) AS max_lag_days
FROM t GROUP BY bdp_day
"""

STREAM_HOURLY_STAGE_COUNTS_SQL = """
SELECT (ct // 3600000) * 3600000 AS window_start, delivery_status, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT device_num) AS BIGINT) AS devices
FROM delivery_log
WHERE ct IS NOT NULL AND delivery_status IN ('00', '01', '02', '03', '04', '05', '06')
GROUP BY 1, 2
"""

STREAM_REGISTRATIONS_SQL = f"""
WITH r AS (SELECT sources, delivery_session, {subjects.payload_key_sql('user_register')} AS account
           FROM (SELECT *, {subjects.PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '06'))
SELECT sources, CAST(count(*) AS BIGINT) AS registrations, CAST(count(DISTINCT account) AS BIGINT) AS accounts,
       CAST(count(DISTINCT delivery_session) AS BIGINT) AS sessions
FROM r WHERE account IS NOT NULL AND account <> '' GROUP BY sources
"""

STREAM_EXPOSURE_CLICKS_SQL = """
SELECT DISTINCT e.delivery_session, e.ct AS exposure_ct, c.ct AS click_ct, c.ct - e.ct AS delay_ms
FROM delivery_log e JOIN delivery_log c
  ON c.delivery_session = e.delivery_session AND e.delivery_status = '03' AND c.delivery_status = '04' AND c.ct >= e.ct
"""
