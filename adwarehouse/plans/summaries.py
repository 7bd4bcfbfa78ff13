"""Summaries stored beside the marts, so that redeliveries and questions about periods don't need the whole log again.

- ``customer_counts``: log rows per day, demographic group and device. Compared
  with a redelivery's own counts it shows what was removed and added.
- ``reach_devices`` and ``reach_steps``: the devices of each day and source, and
  how many of them were last seen on which day before.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwarehouse import schema as S
from adwarehouse.operators import subjects
from adwarehouse.operators.marts import counts_from_device_level
from adwarehouse.plans.jobs import DaySet
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.sources import tables
from adwarehouse.sources.checkpoints import materialize

COUNTS_SCHEMA = S.struct([*S.CUBE_DIMS, S.DEVICE, "rows", S.DAY], {"rows": T.LongType()})
REACH_DEVICES_SCHEMA = S.struct(["sources", S.DEVICE, S.DAY])
REACH_STEPS_SCHEMA = S.struct(["sources", "previous_day", "devices", S.DAY], {"devices": T.LongType()})
MARTS = {"customer_sources": (S.TRAFFIC_DIMS, S.SOURCE_MART_COLUMNS), "customer_cube": (S.CUBE_DIMS, S.CUBE_MART_COLUMNS)}


# --- marts that follow redeliveries -------------------------------------------

def customer_counts(log: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Target-customer rows per day, demographic group and device; rows without a device count under NULL."""
    customer = subjects.with_age_range(subjects.dw_customer(log, as_of_year))
    return customer.groupBy(S.DAY, *S.CUBE_DIMS, S.DEVICE).agg(F.count(F.lit(1)).alias("rows"))


def _mart(counts: DataFrame, key: str) -> DataFrame:
    dims, columns = MARTS[key]
    events = F.when(F.col(S.DEVICE).isNotNull(), F.col("rows")).otherwise(0)
    return counts_from_device_level(counts.withColumn("events", events), dims, columns)


def build_counted_marts(wh: Warehouse, log: DataFrame, as_of_year: int | None = None) -> None:
    """Build both customer marts for all days of ``log``, with the counts that later corrections start from."""
    tables.overwrite_days(customer_counts(log, as_of_year), wh.table("customer_counts", COUNTS_SCHEMA))
    for key in MARTS:
        tables.overwrite_days(_mart(wh.read("customer_counts"), key), wh.table(key))


def correct_marts(wh: Warehouse, redelivery: DataFrame, as_of_year: int | None = None) -> list[str]:
    """Correct both marts by the rows that a redelivery of whole load days removes and adds.

    Only groups that gain or lose rows are counted again, from the redelivery;
    the others keep their stored rows, and days without any such group aren't
    written. Returns the days that changed. The stored counts go last: until
    then a repeated run finds the same changes, and afterwards none.
    """
    wh.table("customer_counts", COUNTS_SCHEMA)
    days = DaySet(days=[r[0] for r in redelivery.select(S.DAY).distinct().collect()])
    new = materialize(customer_counts(redelivery, as_of_year))
    signed = new.unionByName(days.apply(wh.read("customer_counts")).withColumn("rows", -F.col("rows")))
    changed = materialize(signed.groupBy(S.DAY, *S.CUBE_DIMS, S.DEVICE).agg(F.sum("rows").alias("rows")).where("rows <> 0"))
    written = sorted(r[0] for r in changed.select(S.DAY).distinct().collect())
    if written:
        dayset = DaySet(days=written)
        for key, (dims, _) in MARTS.items():
            groups = changed.select(*(F.col(c).alias(f"changed_{c}") for c in (S.DAY, *dims))).distinct()
            same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"changed_{c}")) for c in (S.DAY, *dims)))
            kept = dayset.apply(wh.read(key)).join(groups, same, "left_anti")
            tables.overwrite_days(kept.unionByName(_mart(new.join(groups, same, "left_semi"), key)), wh.table(key), written)
        tables.overwrite_days(dayset.apply(new), wh.table("customer_counts"), written)
    return written


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of the demographic mart whose counts differ; counts are NULL where the group has no row."""
    both = before.withColumn("side", F.lit("old")).unionByName(after.withColumn("side", F.lit("new")))
    counts = [F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for side in ("old", "new") for c in ("user_count", "total_count")]
    differs = ~(F.col("old_user_count").eqNullSafe(F.col("new_user_count")) & F.col("old_total_count").eqNullSafe(F.col("new_total_count")))
    return both.groupBy(*S.CUBE_DIMS, S.DAY).agg(*counts).where(differs)


# --- exact reach of any period --------------------------------------------------

def add_reach_days(wh: Warehouse, log: DataFrame) -> None:
    """Store what the days of ``log`` add to each source's reach.

    A device counts in a period on its first day there, so for every day it is
    enough to know how many of its devices were last seen on which earlier day.
    Earlier days are not touched. When days after the first of ``log`` are stored
    already, ``log`` must hold them again, as what they add may change.
    """
    steps_table = wh.table("reach_steps", REACH_STEPS_SCHEMA)
    shown = subjects.of_stage(log, S.CUSTOMER).where(F.col(S.DEVICE).isNotNull()).select("sources", S.DEVICE, S.DAY).distinct()
    days = sorted(r[0] for r in log.select(S.DAY).distinct().collect())
    if not days:
        return
    later = {r[0] for r in wh.read("reach_steps").where(F.col(S.DAY) >= days[0]).select(S.DAY).distinct().collect()} - set(days)
    if later:
        raise ValueError(f"days after {days[0]} are stored and would change: {sorted(later)}")
    tables.overwrite_days(shown, wh.table("reach_devices", REACH_DEVICES_SCHEMA), days)
    stored = wh.read("reach_devices")
    known = stored.where(F.col(S.DAY) < days[0]).groupBy("sources", S.DEVICE).agg(F.max(S.DAY).alias(S.DAY))
    seen = known.unionByName(stored.where(F.col(S.DAY) >= days[0]))
    previous = F.lag(S.DAY).over(Window.partitionBy("sources", S.DEVICE).orderBy(S.DAY))
    steps = (seen.withColumn("previous_day", previous).where(F.col(S.DAY) >= days[0])
             .groupBy("sources", "previous_day", S.DAY).agg(F.count(F.lit(1)).alias("devices")))
    tables.overwrite_days(steps, steps_table, days)


def reach_by_period(steps: DataFrame, days: list[str]) -> DataFrame:
    """Exact distinct devices per source for every period from one of ``days`` to the same or a later one.

    ``steps`` is the stored table ``reach_steps``, whose size depends on the
    number of days and sources only. Days between those given count as well.
    """
    days = sorted(set(days))
    calendar = F.array(*(F.lit(day) for day in days))
    until = lambda column: F.size(F.filter(calendar, lambda day: day <= F.col(column)))
    # A device seen on a day, and before that on an earlier one, is new to every period that begins in between.
    at = F.size(F.filter(calendar, lambda day: day < F.col(S.DAY))) + 1
    placed = steps.select("sources", "devices", at.alias("at"), until(S.DAY).alias("latest"),
                          F.when(F.col("previous_day").isNull(), 0).otherwise(until("previous_day")).alias("before"))
    starts = (placed.where((F.col("before") < F.col("latest")) & (F.col("at") <= len(days)))
              .select("sources", "at", F.explode(F.sequence(F.col("before") + 1, "latest")).alias("first"), "devices")
              .groupBy("sources", "first", "at").agg(F.sum("devices").alias("devices")))
    order = Window.partitionBy("sources", "first").orderBy("at")
    end = F.coalesce(F.lead("at").over(order) - 1, F.lit(len(days)))
    counted = starts.select("sources", "first", "at", F.sum("devices").over(order).alias("devices"), end.alias("until"))
    return counted.select("sources", "first", F.explode(F.sequence("at", "until")).alias("last"), "devices").select(
        "sources", F.element_at(calendar, F.col("first")).alias("first_day"), F.element_at(calendar, F.col("last")).alias("last_day"), "devices")


# Expected results as DuckDB SQL over a view named delivery_log.
REACH_BY_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT bdp_day FROM delivery_log),
     p AS (SELECT a.bdp_day AS first_day, b.bdp_day AS last_day FROM d a JOIN d b ON a.bdp_day <= b.bdp_day)
SELECT sources, first_day, last_day, count(DISTINCT device_num) AS devices
FROM p JOIN (SELECT DISTINCT sources, device_num, bdp_day FROM delivery_log WHERE delivery_status = '01' AND device_num IS NOT NULL)
       ON bdp_day BETWEEN first_day AND last_day GROUP BY ALL
"""
