"""Publishing customer rows outside the team, without devices that could be told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse import schema as S
from adwarehouse.operators.subjects import with_age_range
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.sources import tables
from adwarehouse.sources.checkpoints import materialize

#: Digits of the area code that are tried, the finest first.
AREA_DIGITS = (6, 4, 2, 0)
SHARED_SCHEMA = S.struct(["device_token", "device_type", "sources", "channels", "area", "age_range", "gender", S.DAY])
WITHHELD_SCHEMA = S.struct(["published", "withheld", S.DAY], dict.fromkeys(("published", "withheld"), S.CUBE_MART_SCHEMA["user_count"].dataType))
_BLOCK = 64


def keyed_token(column: str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column as hex. Whoever can read the query plan can read what the secret gives."""
    if len(secret) < 16:
        raise ValueError("the secret needs 16 bytes or more, else tokens can be guessed")
    if len(secret) > _BLOCK:
        raise ValueError(f"the secret must not be longer than {_BLOCK} bytes")
    inner, outer = (bytes(b ^ pad for b in secret.ljust(_BLOCK, b"\0")) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(F.col(column), "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def shared_areas(customer: DataFrame, k: int) -> DataFrame:
    """For each (area_code, age_range, gender) the finest ``area`` at which at least ``k`` devices share the group.

    Groups that are large enough leave, and the next cut forms groups of the
    rest. Combinations that never reach ``k`` are missing.
    """
    cell = ["code", "age_range", "gender"]
    code = F.when(F.col("area_code").rlike(r"^[0-9]{6}\z"), F.col("area_code"))
    left = materialize(customer.select(code.alias("code"), "age_range", "gender", S.DEVICE).distinct())
    found = None
    for digits in AREA_DIGITS:
        area = F.left("code", F.lit(digits)) if digits else F.lit("")
        cut = left.withColumn("area", area).where("area is not null")
        large = cut.groupBy("area", "age_range", "gender").agg(F.count_distinct(S.DEVICE).alias("devices")).where(F.col("devices") >= k)
        same = F.col("c.area").eqNullSafe(F.col("l.area")) & F.col("c.age_range").eqNullSafe(F.col("l.age_range")) & F.col("c.gender").eqNullSafe(F.col("l.gender"))
        cells = materialize(cut.select("area", *cell).distinct().alias("c").join(large.alias("l"), same, "left_semi"))
        found = cells if found is None else found.union(cells)
        gone = cells.select(*(F.col(c).alias(f"gone_{c}") for c in cell))
        left = left.join(gone, _same(cell, "gone_"), "left_anti")
    return found


def _same(columns: list[str], prefix: str) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition &= F.col(c).eqNullSafe(F.col(prefix + c))
    return condition


def publish_customers(wh: Warehouse, customer: DataFrame, secret: bytes, k: int = 20, table_key: str = "shared_customers") -> DataFrame:
    """Write customer rows with a device to a table that can be handed out; returns it.

    Devices are replaced by keyed tokens, and every row's area, age band and
    gender are shared by at least ``k`` devices of the input. Rows for which
    that can't be had are withheld; the table ``<table_key>_withheld`` counts them
    by day. Both tables keep only the days of ``customer``.
    """
    rows = with_age_range(customer.where(F.col(S.DEVICE) != ""))
    areas = shared_areas(rows, k).select("area", *(F.col(c).alias(f"shared_{c}") for c in ("code", "age_range", "gender")))
    code = F.when(F.col("area_code").rlike(r"^[0-9]{6}\z"), F.col("area_code"))
    placed = rows.withColumn("code", code).join(areas, _same(["code", "age_range", "gender"], "shared_"), "left")
    name, counts = wh.table(table_key, SHARED_SCHEMA), wh.table(f"{table_key}_withheld", WITHHELD_SCHEMA)
    days = [r[0] for r in wh.read(table_key).select(S.DAY).distinct().union(placed.select(S.DAY).distinct()).distinct().collect()]
    tables.overwrite_days(placed.where("area is not null").withColumn("device_token", keyed_token(S.DEVICE, secret)), name, days)
    tables.overwrite_days(placed.groupBy(S.DAY).agg(F.count("area").alias("published"), F.count_if(F.col("area").isNull()).alias("withheld")), counts, days)
    return wh.read(table_key)
