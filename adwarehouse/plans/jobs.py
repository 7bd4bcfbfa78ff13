"""Batch jobs: split the raw log into subjects and refresh the customer marts.

Every job works on a set of load days in one Spark plan (never one plan per
day), writes day-partitioned tables, replaces only the requested days,
clears requested days that produced no rows, and lets failures propagate.
Day bounds are validated before anything is read.
"""

from __future__ import annotations

import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse import schema as S
from adwarehouse.functions.days import in_range, range_days, validate_range
from adwarehouse.operators import subjects
from adwarehouse.operators.marts import CustomerMarts, group_counts
from adwarehouse.plans.warehouse import MART_TABLES, SUBJECT_TABLES, Warehouse
from adwarehouse.sources import tables

SUBJECT_STAGES = {"customer": S.CUSTOMER, "exposure": S.EXPOSURE,
                  "click": S.CLICK, "register": S.REGISTER}


#: Ledger entry under which a run notes its start from scratch and its end.
RUN = "run"


class DaySet:
    """The load days a run covers: a ``[begin, end)`` range or an explicit list."""

    def __init__(self, begin: str | None = None, end: str | None = None,
                 days: list[str] | None = None):
        if days is not None:
            for d in days:
                validate_range(d, d)
            self.days = sorted(set(days))
            self.predicate: Column = F.col(S.DAY).isin(self.days)
        else:
            validate_range(begin, end)
            self.days = range_days(begin, end)
            self.predicate = in_range(begin, end)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate)


def _record(wh: Warehouse, job: str, finished: dict[str, list[str]]) -> None:
    """Note in the run ledger for which days the tables in ``finished`` are done (one small file)."""
    spark = wh.spark
    name = wh.table("run_ledger", partition_by=None)
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    rows = [(job, key, now, d) for key, days in finished.items() for d in days]
    tables.append_rows(spark.createDataFrame(rows, spark.table(name).schema).coalesce(1), name)


def unfinished_days(wh: Warehouse, job: str, table_key: str, days: list[str]) -> list[str]:
    """Of ``days``, those for which ``table_key`` was not written since the last whole run of ``job``."""
    is_run = F.col("table_name") == RUN
    entries = (wh.spark.table(wh.table("run_ledger", partition_by=None))
               .where((F.col("job") == job) & F.col("table_name").isin(table_key, RUN) & F.col(S.DAY).isin(days))
               .groupBy(S.DAY).agg(F.max(F.when(~is_run, F.col("finished_at"))).alias("written"),
                                   F.max(F.when(is_run, F.col("finished_at"))).alias("run")))
    done = {r[0] for r in entries.where("written > run or (written is not null and run is null)").select(S.DAY).collect()}
    return [day for day in days if day not in done]


def build_subject(log: DataFrame, subject: str, days: DaySet,
                  as_of_year: int | None = None) -> DataFrame:
    """The rows of one subject for the given days."""
    rows = days.apply(log)
    if subject == "customer":
        return subjects.dw_customer(rows, as_of_year)
    if subject == "exposure":
        return subjects.dw_exposure(rows)
    if subject == "click":
        return subjects.dw_click(rows)
    if subject == "register":
        return subjects.dw_register(rows)
    raise ValueError(f"unknown subject {subject!r}")


def write_subjects(
    wh: Warehouse, log: DataFrame, days: DaySet, which: list[str],
    as_of_year: int | None = None, job: str | None = None, resume: bool = False,
) -> None:
    """Rebuild the chosen subject tables for ``days`` from one read of the log.

    With ``resume`` only the days that the ledger does not show as written by
    the unfinished run of this job are rebuilt. A single subject is read by
    itself, as the plan then leaves out columns that it doesn't need.
    """
    todo = {s: days for s in which}
    if resume and job:
        left = {s: unfinished_days(wh, job, s, days.days) for s in which}
        todo = {s: days if own == days.days else DaySet(days=own) for s, own in left.items() if own}
    names = {s: wh.table(s) for s in todo}
    if len(todo) == 1:
        [(subject, own)] = todo.items()
        tables.overwrite_days(build_subject(log, subject, own, as_of_year), names[subject], own.days)
    elif todo:
        wanted = reduce(or_, ((F.col(S.STATUS) == SUBJECT_STAGES[s]) & own.predicate for s, own in todo.items()))
        written = tables.overwrite_parts(subjects.all_subjects(log.where(wanted), as_of_year), wh.subjects_folder, S.SUBJECT)
        for subject, own in todo.items():
            got = written.get(subject, [])
            tables.add_days(wh.spark, names[subject], got)
            tables.clear_partitions(wh.spark, names[subject], sorted(set(own.days) - set(got)))
    if job and todo:
        _record(wh, job, {s: own.days for s, own in todo.items()})


def subject_job(wh: Warehouse, log: DataFrame, subject: str, begin: str, end: str,
                as_of_year: int | None = None) -> DataFrame:
    """Build one subject table for a day range and return its rows for that range."""
    days = DaySet(begin, end)
    write_subjects(wh, log, days, [subject], as_of_year)
    return days.apply(wh.read(subject))


def customer_subject_job(wh, log, begin, end, as_of_year=None) -> DataFrame:
    return subject_job(wh, log, "customer", begin, end, as_of_year)


def exposure_subject_job(wh, log, begin, end) -> DataFrame:
    return subject_job(wh, log, "exposure", begin, end)


def click_subject_job(wh, log, begin, end) -> DataFrame:
    return subject_job(wh, log, "click", begin, end)


def register_subject_job(wh, log, begin, end) -> DataFrame:
    return subject_job(wh, log, "register", begin, end)


def generic_subject_job(wh: Warehouse, log: DataFrame, table_key: str, stage: str,
                        keys: list[str], begin: str, end: str) -> DataFrame:
    """Subject table of any stage with a caller's payload keys, for a day range."""
    days = DaySet(begin, end)
    out = subjects.dw_subject_for_stage(days.apply(log), stage, keys)
    name = wh.table(table_key, out.schema)
    tables.overwrite_days(out, name, days.days)
    return days.apply(wh.read(table_key))


def custom_subject_job(wh: Warehouse, source: DataFrame, table_key: str, exprs: list[str], predicate: Column | str,
                       begin: str, end: str, partitions: int | None = None) -> DataFrame:
    """Store a subject of the caller's own: SQL expressions over ``source`` and a predicate that may use their names.

    Replaces the table's days in the range and returns them. ``exprs`` must
    yield ``bdp_day``. ``partitions`` sets the number of tasks that write.
    """
    days = DaySet(begin, end)
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    out = subjects.dw_subject(days.apply(source), exprs, condition)
    tables.overwrite_days(out, wh.table(table_key, out.schema), days.days, partitions)
    return days.apply(wh.read(table_key))


def refresh_marts(wh: Warehouse, days: DaySet, job: str | None = None) -> None:
    """Rebuild both customer marts for ``days`` from one read of the stored customer table."""
    customer = days.apply(wh.read("customer"))
    with CustomerMarts(customer) as marts:
        tables.overwrite_days(marts.sources, wh.table("customer_sources"), days.days)
        tables.overwrite_days(marts.cube, wh.table("customer_cube"), days.days)
    if job:
        _record(wh, job, dict.fromkeys(MART_TABLES, days.days))


def event_mart_job(wh: Warehouse, log: DataFrame, table_key: str, stage: str,
                   days: DaySet | None = None) -> DataFrame:
    """Write the daily mart of one stage (devices and device rows by source,
    channel and device type) for ``days`` (all days when None); returns the
    mart rows of those days."""
    rows = subjects.of_stage(days.apply(log) if days else log, stage)
    out = group_counts(rows, S.TRAFFIC_DIMS, S.SOURCE_MART_COLUMNS)
    name = wh.table(table_key, S.SOURCE_MART_SCHEMA)
    if days is None:
        tables.overwrite_days(out, name)
        return wh.read(table_key)
    tables.overwrite_days(out, name, days.days)
    return days.apply(wh.read(table_key))


def customer_marts_job(wh: Warehouse, begin: str, end: str) -> DataFrame:
    """Refresh both marts for a range; returns the demographic mart rows of the range."""
    days = DaySet(begin, end)
    refresh_marts(wh, days)
    return days.apply(wh.read("customer_cube"))


def run_name(as_of_year: int | None) -> str:
    """The ledger's name for warehouse runs with one reference year."""
    return f"warehouse:{as_of_year}"


def daily_warehouse_run(wh: Warehouse, log: DataFrame, begin: str | None = None,
                        end: str | None = None, as_of_year: int | None = None,
                        days: list[str] | None = None, resume: bool = False) -> DataFrame:
    """Split the log into the four subjects, then refresh both marts from the
    stored customer table. Returns the source mart rows of the run's days.

    Rerunning the same days gives the same tables. With ``resume`` a run that
    stopped part way goes on: what it had written of the subjects is kept. Days
    whose last run came to its end are rebuilt, as their log may have changed.
    """
    dayset = DaySet(begin, end, days)
    job = run_name(as_of_year)
    if not resume:
        _record(wh, job, {RUN: dayset.days})
    write_subjects(wh, log, dayset, SUBJECT_TABLES, as_of_year, job=job, resume=resume)
    refresh_marts(wh, dayset, job=job)
    _record(wh, job, {RUN: dayset.days})
    return dayset.apply(wh.read("customer_sources"))


def backfill_subjects(wh: Warehouse, log: DataFrame, begin: str, end: str,
                      as_of_year: int | None = None) -> DataFrame:
    """Rebuild all four subject tables for a long range in one pass over the log; returns rows per (day, subject)."""
    days = DaySet(begin, end)
    write_subjects(wh, log, days, SUBJECT_TABLES, as_of_year)
    return written_row_counts(wh, days, SUBJECT_TABLES)


def written_row_counts(wh: Warehouse, days: DaySet, keys: list[str]) -> DataFrame:
    """Rows per (bdp_day, table) as stored; Parquet answers from file footers."""
    parts = [days.apply(wh.read(k)).groupBy(S.DAY)
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(S.DAY, F.lit(k).alias("subject"), "rows") for k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected results as DuckDB SQL over a view named delivery_log.
BACKFILL_SUBJECTS_SQL = """
SELECT bdp_day,
       CASE delivery_status WHEN '01' THEN 'customer' WHEN '03' THEN 'exposure'
            WHEN '04' THEN 'click' WHEN '06' THEN 'register' END AS subject,
       CAST(count(*) AS BIGINT) AS rows
FROM delivery_log WHERE delivery_status IN ('01', '03', '04', '06') GROUP BY 1, 2
"""
