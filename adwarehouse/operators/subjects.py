"""Subject tables split from the raw log.

Each subject keeps every log row of its stage, exactly as written (no
trimming, duplicates kept), and adds columns read from the payload. Stage
codes compare as exact text, so ``'1'`` or ``' 01'`` are not stage ``01``.
The stage predicate is pushed to the Parquet scan and the payload column is
only read by subjects that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions import ids
from adwarehouse.functions.bands import age_band
from adwarehouse.functions.days import in_range
from adwarehouse.functions.payload import PAYLOAD, payload_field, with_payload_fields
from adwarehouse.schema import (
    BASE_COLUMNS, CLICK, CUSTOMER, CUSTOMER_PAYLOAD_KEYS, DAY, EXPOSURE,
    KNOWN_PAYLOAD_KEYS, REGISTER, SESSION, STAGE_CODES, STATUS, SUBJECT,
)

#: The subject table that each stage feeds.
SUBJECT_OF_STAGE = {stage: subject for stage, _, subject in STAGE_CODES if subject}


def of_stage(log: DataFrame, stage: str) -> DataFrame:
    """Rows whose stage code equals ``stage`` exactly."""
    return log.where(F.col(STATUS) == F.lit(stage))


def select_days(log: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """All days when no bounds are given, else the day range rule of :func:`in_range`."""
    if begin is None and end is None:
        return log
    return log.where(in_range(begin, end))


def dw_subject(
    log: DataFrame,
    exprs: list[str | Column],
    predicate: Column | str | None = None,
) -> DataFrame:
    """Generic subject: a projection of the log followed by a predicate.

    The predicate is applied after the projection, so it may use derived
    columns; Catalyst still pushes the parts on raw columns to the scan.
    """
    cols = [F.expr(e) if isinstance(e, str) else e for e in exprs]
    out = log.select(*cols)
    if predicate is not None:
        out = out.where(predicate)
    return out


def customer_projection(rows: DataFrame, as_of_year: int | None = None,
                        keep: list[str] | None = None) -> DataFrame:
    """The 18 customer columns from stage 01 rows (plus ``keep`` raw columns).

    The payload is parsed once per row for all eight keys; age and gender
    come from the ID text.
    """
    fields = with_payload_fields(rows, CUSTOMER_PAYLOAD_KEYS)
    return fields.select(
        *BASE_COLUMNS, "idcard",
        ids.age("idcard", as_of_year).alias("age"), ids.gender("idcard").alias("gender"),
        "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
        "ct", DAY, *(keep or []))


def dw_customer(log: DataFrame, as_of_year: int | None = None,
                begin: str | None = None, end: str | None = None) -> DataFrame:
    """Target-customer subject (stage ``01``) with payload fields, age and gender."""
    rows = of_stage(select_days(log, begin, end), CUSTOMER)
    return customer_projection(rows, as_of_year)


def _event_subject(log: DataFrame, stage: str, begin, end) -> DataFrame:
    return of_stage(select_days(log, begin, end), stage).select(*BASE_COLUMNS, "ct", DAY)


def dw_exposure(log: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Exposure subject (stage ``03``); the payload is dropped."""
    return _event_subject(log, EXPOSURE, begin, end)


def dw_click(log: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Click subject (stage ``04``); the payload is dropped."""
    return _event_subject(log, CLICK, begin, end)


def dw_register(log: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Registration subject (stage ``06``) led by the account id ``user_id``."""
    rows = of_stage(select_days(log, begin, end), REGISTER)
    return rows.select(payload_field("user_register").alias("user_id"), *BASE_COLUMNS, "ct", DAY)


def dw_subject_for_stage(
    log: DataFrame, stage: str, keys: list[str],
    begin: str | None = None, end: str | None = None,
) -> DataFrame:
    """Subject of any stage code with a caller's payload keys as extra text columns."""
    rows = of_stage(select_days(log, begin, end), stage)
    return with_payload_fields(rows, keys).select(*BASE_COLUMNS, *keys, "ct", DAY)


def all_subjects(log: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """The rows of all four subjects from one read of the log, with the column ``subject`` naming the table of each.

    Columns are those of all subjects together; a row has NULL in those that
    its subject lacks. Payloads are only parsed where the subject needs them.
    """
    of = lambda stage, column: F.when(F.col(STATUS) == stage, F.col(column)).alias(column)
    subject = F.col(STATUS)
    rows = log.where(subject.isin(*SUBJECT_OF_STAGE)).withColumn(PAYLOAD, F.when(subject.isin(CUSTOMER, REGISTER), F.col(PAYLOAD)))
    fields = with_payload_fields(rows, [*CUSTOMER_PAYLOAD_KEYS, "user_register"]).select(
        *BASE_COLUMNS, *(of(CUSTOMER, key) for key in CUSTOMER_PAYLOAD_KEYS), of(REGISTER, "user_register"), "ct", DAY)
    names = F.create_map(*(F.lit(x) for pair in SUBJECT_OF_STAGE.items() for x in pair))
    return fields.withColumns({"age": ids.age("idcard", as_of_year), "gender": ids.gender("idcard"), SUBJECT: names[F.col(STATUS)]}
                              ).withColumnRenamed("user_register", "user_id")


def extract_payload_fields(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every log row with one text column per known payload key."""
    keys = keys or KNOWN_PAYLOAD_KEYS
    return with_payload_fields(log, keys).select(SESSION, STATUS, DAY, "ct", *keys)


def dm_customer_input(customer: DataFrame) -> DataFrame:
    """Mart input: the customer subject narrowed to 13 columns with ``age_range``."""
    return customer.select(
        *BASE_COLUMNS, "idcard", "age", age_band("age").alias("age_range"),
        "gender", "area_code", "ct", DAY,
    )


def with_age_range(customer: DataFrame) -> DataFrame:
    return customer.withColumn("age_range", age_band("age"))


# Expected results as DuckDB SQL over a view named delivery_log. Payloads that are
# not strict JSON but become strict JSON with single quotes read as double
# quotes are read that way, as get_json_object does.
PAYLOAD_TEXT_SQL = (
    "CASE WHEN json_valid(exts) THEN exts "
    "WHEN json_valid(replace(exts, '''', '\"')) THEN replace(exts, '''', '\"') END"
)


def payload_key_sql(key: str, text: str = "_j") -> str:
    return f"json_extract_string({text}, '$.{key}')"


def customer_rows_sql(as_of_year: int, keep_payload: bool = False) -> str:
    """DuckDB CTE body computing the customer subject of every day."""
    idc = payload_key_sql("idcard")
    keys = ", ".join(f"{payload_key_sql(k)} AS {k}" for k in
                     ["area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid"])
    return f"""
    SELECT delivery_session, delivery_status, device_num, device_type, sources, channels,
           {idc} AS idcard,
           CAST({as_of_year} - TRY_CAST(NULLIF(regexp_extract({idc}, '[0-9]{{6}}([0-9]{{4}})', 1), '') AS INTEGER) AS INTEGER) AS age,
           CAST(TRY_CAST(NULLIF(regexp_extract({idc}, '[0-9]{{16}}([0-9])', 1), '') AS INTEGER) % 2 AS INTEGER) AS gender,
           {keys}, ct, bdp_day{', exts' if keep_payload else ''}
    FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '01')
    """


AGE_BAND_CASE_SQL = ("CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' "
                     "WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' "
                     "WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END")

CUSTOMER_ROWS_SQL = customer_rows_sql(2026)
CUSTOMER_WITH_BAND_SQL = f"SELECT *, {AGE_BAND_CASE_SQL} AS age_range FROM ({CUSTOMER_ROWS_SQL})"

DW_CUSTOMER_SQL = CUSTOMER_ROWS_SQL
DW_EXPOSURE_SQL = ("SELECT delivery_session, delivery_status, device_num, device_type, sources, channels, "
                   "ct, bdp_day FROM delivery_log WHERE delivery_status = '03'")
DW_CLICK_SQL = ("SELECT delivery_session, delivery_status, device_num, device_type, sources, channels, "
                "ct, bdp_day FROM delivery_log WHERE delivery_status = '04'")
DW_REGISTER_SQL = f"""
SELECT {payload_key_sql('user_register')} AS user_id, delivery_session, delivery_status, device_num,
       device_type, sources, channels, ct, bdp_day
FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '06')
"""
DW_BID_SUBJECT_SQL = f"""
SELECT delivery_session, delivery_status, device_num, device_type, sources, channels,
       {payload_key_sql('matter_id')} AS matter_id, {payload_key_sql('aid')} AS aid,
       {payload_key_sql('bid_price')} AS bid_price, ct, bdp_day
FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log WHERE delivery_status = '02')
"""
EXTRACT_PAYLOAD_FIELDS_SQL = f"""
SELECT delivery_session, delivery_status, bdp_day, ct,
       {', '.join(f"{payload_key_sql(k)} AS {k}" for k in KNOWN_PAYLOAD_KEYS)}
FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log)
"""

DM_CUSTOMER_INPUT_SQL = f"""
SELECT delivery_session, delivery_status, device_num, device_type, sources, channels, idcard, age,
       {AGE_BAND_CASE_SQL} AS age_range, gender, area_code, ct, bdp_day
FROM ({CUSTOMER_ROWS_SQL})
"""
SCAN_TABLE_PROJECTION_SQL = f"""
SELECT delivery_session, delivery_status, device_num, {payload_key_sql('idcard')} AS idcard, ct, bdp_day
FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS _j FROM delivery_log)
"""
FILTER_DAY_SQL = "SELECT * FROM delivery_log WHERE bdp_day = (SELECT min(bdp_day) FROM delivery_log)"
FILTER_DAY_STAGE_SQL = (FILTER_DAY_SQL + " AND delivery_status = '01'")
FILTER_DAY_RANGE_SQL = "SELECT * FROM delivery_log WHERE try_strptime(bdp_day, '%Y%m%d') IS NOT NULL"
DERIVE_AGE_SQL = f"SELECT idcard, any_value(age) AS age, CAST(count(*) AS BIGINT) AS rows FROM ({CUSTOMER_ROWS_SQL}) GROUP BY idcard"
DERIVE_GENDER_SQL = f"SELECT idcard, any_value(gender) AS gender, CAST(count(*) AS BIGINT) AS rows FROM ({CUSTOMER_ROWS_SQL}) GROUP BY idcard"
DERIVE_AGE_BAND_SQL = f"""
SELECT age, {AGE_BAND_CASE_SQL} AS age_range, rows
FROM (SELECT age, CAST(count(*) AS BIGINT) AS rows FROM ({CUSTOMER_ROWS_SQL}) GROUP BY age)
"""
COUNT_DISTINCT_DEVICES_SQL = f"SELECT bdp_day, CAST(count(DISTINCT device_num) AS BIGINT) AS user_count FROM ({CUSTOMER_ROWS_SQL}) GROUP BY bdp_day"
COUNT_DEVICE_EVENTS_SQL = f"SELECT bdp_day, CAST(count(device_num) AS BIGINT) AS total_count FROM ({CUSTOMER_ROWS_SQL}) GROUP BY bdp_day"
DECODE_CODES_SQL = """
SELECT delivery_status,
       CASE delivery_status WHEN '00' THEN 'non-target' WHEN '01' THEN 'target customer' WHEN '02' THEN 'bid'
            WHEN '03' THEN 'exposure' WHEN '04' THEN 'click' WHEN '05' THEN 'arrival'
            WHEN '06' THEN 'registration' END AS label,
       coalesce(delivery_status IN ('00', '01', '02', '03', '04', '05', '06'), false) AS known,
       CAST(count(*) AS BIGINT) AS rows
FROM delivery_log GROUP BY delivery_status
"""
