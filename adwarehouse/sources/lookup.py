"""A copy of the raw log laid out so that one device's rows, or one hour's, lie in few files.

The rows are cut into strips by device, and each strip into files by time, with
as many strips as files in a strip. A lookup by device reads one strip and a
lookup by hour one file or two of each, so either reads about the square root
of all files. Cuts follow the rows, not the values: a device with very many rows
gets strips of its own and is split by time like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.functions.clock import HOUR_MS
from adwarehouse.schema import DEVICE

STRIP, FILE = "strip", "file"


def _hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour", F.floor(F.col("ct") / HOUR_MS).cast("bigint"))


def in_strips(log: DataFrame, strips: int) -> DataFrame:
    """The rows with the number of their ``strip`` by device. A strip is dealt over as many tasks as there are strips."""
    return log.repartitionByRange(strips * strips, DEVICE, "ct").withColumn(STRIP, F.floor(F.spark_partition_id() / strips).cast("int"))


def write_for_lookups(log: DataFrame, folder: str, files: int = 64, file_rows: int = 1_000_000) -> None:
    """Write every row of ``log`` to at least ``files`` new files below ``folder`` (fewer when there are too few rows).

    A long log gets more files, of about ``file_rows`` rows each, so that no
    task has to take more than that.
    """
    strips = math.isqrt(max(files, log.count() // file_rows + 1) - 1) + 1
    in_strips(log, strips).repartitionByRange(strips * strips, STRIP, "ct").write.mode("error").partitionBy(STRIP).parquet(folder)


def file_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per file its ``strip``, number of ``rows``, and the least and greatest device and hour; NULLs are left out."""
    rows = _hour(spark.read.parquet(folder).withColumn(FILE, F.col("_metadata.file_path")))
    return rows.groupBy(STRIP, FILE).agg(
        F.count(F.lit(1)).alias("rows"), F.min(DEVICE).alias("first_device"), F.max(DEVICE).alias("last_device"),
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))


def look_up(spark: SparkSession, bounds: DataFrame, device: str | None = None, hour: int | None = None) -> DataFrame | None:
    """The log rows of a device, of an hour, or of a device in an hour; None when no file can hold any.

    ``bounds`` is what :func:`file_bounds` returned, best kept as a table. Only the files that may hold such rows are opened.
    """
    may_hold, wanted = F.lit(True), F.lit(True)
    if device is not None:
        may_hold &= F.lit(device).between(F.col("first_device"), F.col("last_device"))
        wanted &= F.col(DEVICE) == device
    if hour is not None:
        may_hold &= F.lit(hour).between(F.col("first_hour"), F.col("last_hour"))
        wanted &= (F.col("ct") >= hour * HOUR_MS) & (F.col("ct") < (hour + 1) * HOUR_MS)
    files = [r[0] for r in bounds.where(may_hold).select(FILE).collect()]
    return spark.read.parquet(*files).where(wanted) if files else None


def lookup_costs(spark: SparkSession, folder: str, bounds: DataFrame) -> DataFrame:
    """For every device and hour in the log: its rows, the files that a lookup reads, and all files."""
    rows, total = _hour(spark.read.parquet(folder)), bounds.count()
    # Strips don't overlap, so only the files of a device's own strips can enclose it.
    devices = rows.where(F.col(DEVICE).isNotNull()).groupBy(STRIP, DEVICE).agg(F.count(F.lit(1)).alias("n"))
    near = devices.join(F.broadcast(bounds.drop("rows")), STRIP).where(F.col(DEVICE).between(F.col("first_device"), F.col("last_device")))
    near = near.groupBy(STRIP, DEVICE, "n").agg(F.count(F.lit(1)).alias("files")).groupBy(DEVICE).agg(F.sum("n").alias("rows"), F.sum("files").alias("files_read"))
    # There are few distinct hours, however long the log is.
    hours = rows.where("hour is not null").groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    read = hours.join(F.broadcast(bounds.drop("rows")), F.col("hour").between(F.col("first_hour"), F.col("last_hour")))
    read = read.groupBy("hour", "n").agg(F.count(F.lit(1)).alias("files_read"))
    return (near.select(F.lit("device").alias("kind"), F.col(DEVICE).alias("value"), "rows", "files_read")
            .union(read.select(F.lit("hour"), F.col("hour").cast("string"), "n", "files_read"))
            .withColumn("files", F.lit(total).cast("bigint")))
