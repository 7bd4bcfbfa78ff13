"""Reading the raw delivery log and other inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.schema import DAY, LOG_COLUMNS, LOG_SCHEMA, STATUS, KNOWN_STAGES
from adwarehouse.functions.clock import day_date


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw log with its nine declared columns; nothing is inferred.

    ``bdp_day`` stays text even when the files are laid out as
    ``bdp_day=yyyyMMdd`` folders, so day predicates prune partitions.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet folder by path."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def scan_projection(spark: SparkSession, table: str, exprs: list[str]) -> DataFrame:
    """Read a table and apply a list of SQL expressions, as a projection.

    Catalyst prunes the scan to the columns the expressions use and pushes
    later filters below the projection.
    """
    return read_table(spark, table).selectExpr(*exprs)


def is_load_day(day: str = DAY) -> Column:
    """Whether a text is a calendar date written as yyyyMMdd."""
    return F.coalesce(F.col(day).rlike(r"^[0-9]{8}$") & day_date(day).isNotNull(), F.lit(False))


def rejection_reason(df: DataFrame, load_days: list[str] | None = None) -> DataFrame:
    """Add ``reason``: 'stage' for a NULL or unknown stage code (exact text),
    else 'day' when ``bdp_day`` is not a calendar date written as yyyyMMdd,
    else NULL for an accepted row. Where it is known which days of ``df`` are
    such dates, ``load_days`` saves reading a date in every row."""
    stage_ok = F.coalesce(F.col(STATUS).isin(KNOWN_STAGES), F.lit(False))
    day_ok = is_load_day() if load_days is None else F.coalesce(F.col(DAY).isin(load_days), F.lit(False))
    return df.withColumn("reason", F.when(~stage_ok, "stage").when(~day_ok, "day"))


def split_valid(df: DataFrame, load_days: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with the log columns unchanged, rejected rows with reason)."""
    tagged = rejection_reason(df, load_days)
    return (
        tagged.where(F.col("reason").isNull()).select(*LOG_COLUMNS),
        tagged.where(F.col("reason").isNotNull()),
    )
