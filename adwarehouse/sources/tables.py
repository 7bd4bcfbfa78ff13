"""Partitioned warehouse tables and day-replacing writes.

Tables are Parquet tables in the session catalog, partitioned by
``bdp_day`` and created with ``partitionOverwriteMode=dynamic`` so an
overwrite replaces exactly the days it carries rows for. Requested days that
produced no rows are cleared with a static ``INSERT OVERWRITE ... PARTITION``
of an empty result, so Spark itself removes the stale day; days the table
never had cost nothing. Columns are
always placed by name.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwarehouse.schema import DAY

#: Partition column of tables that are replaced as a whole.
VERSION = "version"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: str | None = DAY,
) -> None:
    """Create a day-partitioned Parquet table unless it exists.

    With a ``location`` the table is external, so a new session can register
    the folder again and pick up the days already written there.
    """
    if spark.catalog.tableExists(name):
        return
    loc = f" LOCATION '{location}'" if location else ""
    parts = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
        f"{parts}{loc} OPTIONS ('partitionOverwriteMode'='dynamic')"
    )
    if location and partition_by and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def rebalance_days(df: DataFrame) -> DataFrame:
    """Spread rows over tasks by day before a write.

    Adaptive execution splits a large day into advisory-sized partitions and
    merges small ones, so the files per day stay bounded by size rather than
    by a fixed count, and no day lands in a single task.
    """
    return df.hint("rebalance", DAY)


def clear_partitions(spark: SparkSession, name: str, values: list[str], column: str = DAY) -> None:
    """Empty those of the given days, or other values of the partition column, that the table holds."""
    if not values:
        return
    held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    values = [v for v in values if v in held]
    if not values:
        return
    schema = spark.table(name).schema
    cols = [f.name for f in schema.fields if f.name != column]
    empty = spark.createDataFrame([], T.StructType([schema[c] for c in cols]))
    view = f"_adw_empty_{uuid.uuid4().hex[:12]}"
    empty.createOrReplaceTempView(view)
    try:
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({column}='{value}') "
                f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
            )
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({column}='{value}')")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_days(df: DataFrame, name: str, requested_days: list[str] | None = None, partitions: int | None = None,
                   spread: bool = True) -> None:
    """Replace the days ``df`` carries in table ``name``; other days keep their rows.

    ``requested_days`` that end up without rows are cleared; which days got
    rows is observed during the write. Rows are spread over tasks by size, or
    over ``partitions`` tasks when a number is given. Unset ``spread`` for rows
    read from a table like this one: its files have a good size, so each task
    writes what it read and nothing is shuffled.
    """
    out = df.select(*table_columns(df.sparkSession, name))
    seen = Observation()
    if requested_days:
        out = out.observe(seen, F.collect_set(DAY).alias("days"))
    if partitions:
        out = out.repartition(partitions)
    elif spread:
        out = rebalance_days(out)
    out.write.insertInto(name, overwrite=True)
    if requested_days:
        try:
            written = seen.get["days"]
        except Py4JJavaError:  # Spark drops the observation from a plan that turns out to have no rows
            written = [r[0] for r in df.select(DAY).distinct().collect()]
        clear_partitions(df.sparkSession, name, sorted(set(requested_days) - set(written)))


def overwrite_parts(df: DataFrame, folder: str, outer: str) -> dict[str, list[str]]:
    """Write tables that lie side by side below ``folder``, one per value of ``outer``, in one job.

    Replaces exactly the days that each table gets rows for, and returns them
    by table. The tables themselves must learn of new days, see :func:`add_days`.
    """
    seen = Observation()
    rows = df.observe(seen, F.collect_set(F.struct(outer, DAY)).alias("parts"))
    (rows.hint("rebalance", outer, DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(outer, DAY).parquet(folder))
    try:
        parts = seen.get["parts"]
    except Py4JJavaError:  # Spark drops the observation from a plan that turns out to have no rows
        parts = df.select(outer, DAY).distinct().collect()
    written: dict[str, list[str]] = {}
    for table, day in parts:
        written.setdefault(table, []).append(day)
    return written


def add_days(spark: SparkSession, name: str, days: list[str]) -> None:
    """Make days known to a table that were written to its folder from outside."""
    if days:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({DAY}='{day}')" for day in days))
    spark.catalog.refreshTable(name)


def _versions(spark: SparkSession, name: str) -> list[int]:
    return sorted(int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect())


def read_latest(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of a table that :func:`write_version` keeps."""
    newest = (_versions(spark, name) or [0])[-1]
    return spark.table(name).where(F.col(VERSION) == newest).drop(VERSION)


def write_version(df: DataFrame, name: str, keep_previous: bool = True) -> None:
    """Replace all rows of a table partitioned by ``version``.

    The rows become a new version that appears as a whole once written, so a
    failed write leaves the table as it was, and ``df`` may read the version
    it replaces. That one stays for readers that have begun, unless
    ``keep_previous`` is unset; older ones go.
    """
    spark = df.sparkSession
    held = _versions(spark, name)
    out = df.withColumn(VERSION, F.lit((held or [0])[-1] + 1))
    out.select(*table_columns(spark, name)).write.insertInto(name, overwrite=True)
    clear_partitions(spark, name, [str(v) for v in (held[:-1] if keep_previous else held)], VERSION)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows, placing columns by name."""
    target = table_columns(df.sparkSession, name)
    df.select(*target).write.insertInto(name, overwrite=False)


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Path-based write partitioned by day; overwrite replaces only the days present."""
    (rebalance_days(df).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))
