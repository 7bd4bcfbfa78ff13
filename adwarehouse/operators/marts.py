"""Daily marts: distinct devices and device events by traffic and demographic groups.

``user_count`` is the exact number of distinct non-NULL devices in a group
and ``total_count`` the number of rows with a non-NULL device, so both may
be 0. NULL dimension values form their own groups. Device counts never add
up across groups, so every mart is computed from device-level rows, never
summed from a finer mart.

Scale notes: distinct counts are planned by Spark as a two-level
aggregation whose first exchange is keyed by (group, device); map-side
partial aggregation collapses a hot device before the shuffle, and the
second exchange carries one row per group and map task.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions.payload import payload_field
from adwarehouse.operators.subjects import (
    CUSTOMER_ROWS_SQL, CUSTOMER_WITH_BAND_SQL, PAYLOAD_TEXT_SQL, of_stage, payload_key_sql,
    with_age_range,
)
from adwarehouse.schema import (
    CLICK, CUBE_DIMS, CUBE_MART_COLUMNS, DAY, DEVICE, EXPOSURE, REGISTER,
    SOURCE_MART_COLUMNS, TRAFFIC_DIMS,
)

#: The mart dimension with by far the most values.
AREA = "area_code"


def count_distinct_devices(device: str = DEVICE) -> Column:
    """``user_count``: exact distinct non-NULL devices."""
    return F.count_distinct(F.col(device)).cast("bigint").alias("user_count")


def count_device_events(device: str = DEVICE) -> Column:
    """``total_count``: rows with a non-NULL device."""
    return F.count(F.col(device)).cast("bigint").alias("total_count")


def group_counts(rows: DataFrame, dims: list[str], columns: list[str] | None = None) -> DataFrame:
    """Both counts per (bdp_day, *dims), straight from detail rows."""
    out = rows.groupBy(DAY, *dims).agg(count_distinct_devices(), count_device_events())
    return out.select(*(columns or dims + ["user_count", "total_count", DAY]))


def device_level(rows: DataFrame, dims: list[str]) -> DataFrame:
    """One row per (bdp_day, *dims, device) with ``events`` = rows with that device.

    Rows with a NULL device keep their group with ``events`` 0, so a group of
    only NULL devices still shows up with zero counts.
    """
    return rows.groupBy(DAY, *dims, DEVICE).agg(
        F.count(F.col(DEVICE)).cast("bigint").alias("events"))


def counts_from_device_level(dev: DataFrame, dims: list[str], columns: list[str]) -> DataFrame:
    """Exact counts per (bdp_day, *dims) from device-level rows of a finer grain."""
    out = dev.groupBy(DAY, *dims).agg(
        F.count_distinct(F.col(DEVICE)).cast("bigint").alias("user_count"),
        F.sum("events").cast("bigint").alias("total_count"),
    )
    return out.select(*columns)


def dm_customer_sources(customer: DataFrame) -> DataFrame:
    """Source mart: counts by source, channel and device type per day."""
    return group_counts(customer, TRAFFIC_DIMS, SOURCE_MART_COLUMNS)


def dm_customer_cube(customer: DataFrame) -> DataFrame:
    """Demographic mart: as the source mart, also by age band, gender and area.

    The finest grain only; no subtotals (see :func:`dm_customer_rollup`).
    """
    return group_counts(with_age_range(customer), CUBE_DIMS, CUBE_MART_COLUMNS)


class CustomerMarts:
    """Both customer marts from one read of the customer rows.

    The rows are reduced once to distinct (day, six dimensions, device) with
    their event counts; that much smaller result is persisted and both marts
    are aggregated from it. Use as a context manager so the cache is always
    cleared.
    """

    def __init__(self, customer: DataFrame):
        self.device_level = device_level(with_age_range(customer), CUBE_DIMS).persist(
            StorageLevel.MEMORY_AND_DISK)

    @property
    def sources(self) -> DataFrame:
        return counts_from_device_level(self.device_level, TRAFFIC_DIMS, SOURCE_MART_COLUMNS)

    @property
    def cube(self) -> DataFrame:
        return counts_from_device_level(self.device_level, CUBE_DIMS, CUBE_MART_COLUMNS)

    def unpersist(self) -> None:
        self.device_level.unpersist()

    def __enter__(self) -> "CustomerMarts":
        return self

    def __exit__(self, *exc) -> None:
        self.unpersist()


def _subset_counts(dev: DataFrame, dims: list[str], kept: list[str]) -> DataFrame:
    """Counts for every subset of ``dims`` that holds all of ``kept``, from device-level rows."""
    bit = {dim: 1 << (len(CUBE_DIMS) - 1 - i) for i, dim in enumerate(CUBE_DIMS)}
    always = sum(bit[dim] for dim in CUBE_DIMS if dim not in dims)
    masks = [always]
    for dim in dims:
        if dim not in kept:
            masks += [mask | bit[dim] for mask in masks]
    subsets = dev.withColumn("grouping_id", F.explode(F.array(*(F.lit(mask).cast("bigint") for mask in masks))))
    shown = subsets.select(DAY, DEVICE, "events", "grouping_id", *kept, *(
        F.when(F.col("grouping_id").bitwiseAND(bit[dim]) == 0, F.col(dim)).alias(dim) for dim in dims if dim not in kept))
    groups = [DAY, "grouping_id", *dims]
    return (shown.groupBy(*groups, DEVICE).agg(F.sum("events").alias("events"))
            .groupBy(*groups).agg(F.count(DEVICE).cast("bigint").alias("user_count"), F.sum("events").cast("bigint").alias("total_count")))


def dm_customer_rollup(customer: DataFrame, task_rows: int = 20_000) -> DataFrame:
    """Customer mart with every subset of the six dimensions rolled up, per day.

    ``grouping_id`` has bit 2^(5-i) set when dimension i is rolled up (and
    shown as NULL). Nearly every row has an area of its own, so subsets with the
    area have about as many groups as there are rows. They are counted where
    the rows of a day's area lie, and nothing of them is shuffled. The other
    subsets have few groups. They are formed where a day's device lies, and
    only their counts are shuffled. A task gets about ``task_rows`` rows, as
    each becomes 32, which should fit in memory.
    """
    tasks = max(customer.count() // task_rows + 1, int(customer.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = with_age_range(customer).select(DAY, *CUBE_DIMS, DEVICE).repartition(tasks, DAY, AREA)
    by_area = _subset_counts(device_level(rows, CUBE_DIMS), CUBE_DIMS, [AREA])
    others = [dim for dim in CUBE_DIMS if dim != AREA]
    by_device = _subset_counts(device_level(rows, others).repartition(tasks, DAY, DEVICE), others, []).withColumn(AREA, F.lit(None).cast("string"))
    return by_area.unionByName(by_device).select(*CUBE_DIMS, "grouping_id", "user_count", "total_count", DAY)


def dm_exposure_sources(log: DataFrame) -> DataFrame:
    """Daily exposure mart over stage ``03`` rows."""
    return group_counts(of_stage(log, EXPOSURE), TRAFFIC_DIMS, SOURCE_MART_COLUMNS)


def dm_click_sources(log: DataFrame) -> DataFrame:
    """Daily click mart over stage ``04`` rows."""
    return group_counts(of_stage(log, CLICK), TRAFFIC_DIMS, SOURCE_MART_COLUMNS)


def dm_register_sources(log: DataFrame) -> DataFrame:
    """Daily registration mart: devices, device rows and distinct accounts."""
    rows = of_stage(log, REGISTER).withColumn("_account", payload_field("user_register"))
    account = F.when(F.col("_account") != "", F.col("_account"))
    return rows.groupBy(DAY, *TRAFFIC_DIMS).agg(
        count_distinct_devices(), count_device_events(),
        F.count_distinct(account).cast("bigint").alias("account_count"),
    ).select(*TRAFFIC_DIMS, "user_count", "total_count", "account_count", DAY)


# Expected results as DuckDB SQL over a view named delivery_log.

_MART_SQL = """
SELECT {dims}, CAST(count(DISTINCT device_num) AS BIGINT) AS user_count,
       CAST(count(device_num) AS BIGINT) AS total_count, bdp_day
FROM ({rows}) GROUP BY bdp_day, {dims}
"""
CUSTOMER_SOURCES_SQL = _MART_SQL.format(dims="sources, channels, device_type", rows=CUSTOMER_ROWS_SQL)
CUSTOMER_CUBE_SQL = _MART_SQL.format(
    dims="sources, channels, device_type, age_range, gender, area_code", rows=CUSTOMER_WITH_BAND_SQL)
EXPOSURE_SOURCES_SQL = _MART_SQL.format(
    dims="sources, channels, device_type", rows="SELECT * FROM delivery_log WHERE delivery_status = '03'")
CLICK_SOURCES_SQL = _MART_SQL.format(
    dims="sources, channels, device_type", rows="SELECT * FROM delivery_log WHERE delivery_status = '04'")
REGISTER_SOURCES_SQL = f"""
SELECT sources, channels, device_type, CAST(count(DISTINCT device_num) AS BIGINT) AS user_count,
       CAST(count(device_num) AS BIGINT) AS total_count,
       CAST(count(DISTINCT NULLIF({payload_key_sql('user_register')}, '')) AS BIGINT) AS account_count,
       bdp_day
FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '06')
GROUP BY bdp_day, sources, channels, device_type
"""
CUSTOMER_ROLLUP_SQL = f"""
SELECT sources, channels, device_type, age_range, gender, area_code,
       CAST(grouping(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS grouping_id,
       CAST(count(DISTINCT device_num) AS BIGINT) AS user_count,
       CAST(count(device_num) AS BIGINT) AS total_count, bdp_day
FROM ({CUSTOMER_WITH_BAND_SQL})
GROUP BY bdp_day, CUBE(sources, channels, device_type, age_range, gender, area_code)
"""
