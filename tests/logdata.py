"""A small hand-built delivery log with known subjects and marts.

Every id and ID number here is made up for the tests.
"""

from __future__ import annotations

from adwarehouse.schema import LOG_SCHEMA

# Made-up payloads: a full one, one with missing keys, and a registration.
PA = ('{"idcard":"99000119900101001X","area_code":"990001","longitude":"100.50",'
      '"latitude":"20.25","matter_id":"m1","model_code":"mc1","model_version":"v1","aid":"a1"}')
PB = '{"idcard":"990002200612310028","area_code":"990002"}'
PR = '{"user_register":"u1"}'

# (session, status, device, device_type, sources, channels, exts, ct, bdp_day)
ROWS = [
    ("s1", "01", "d1", "1", "srcA", "ch1", PA, 1, "20240101"),
    ("s2", "01", "d1", "1", "srcA", "ch1", PA, 2, "20240101"),
    ("s3", "01", "d2", "1", "srcA", "ch1", PB, 3, "20240101"),
    ("s4", "01", "d1", "1", "srcA", "ch1", "not json", 4, "20240101"),
    ("s5", "01", None, "2", "srcB", None, PB, 5, "20240101"),
    ("s6", "01", "d1", "1", "srcA", "ch1", PA, 6, "20240102"),
    ("s1", "02", "d1", "1", "srcA", "ch1", None, 7, "20240101"),
    ("s1", "03", "d1", "1", "srcA", "ch1", None, 8, "20240101"),
    ("s1", "03", "d1", "1", "srcA", "ch1", None, 8, "20240101"),
    ("s1", "04", "d1", "1", "srcA", "ch1", None, 9, "20240101"),
    ("s1", "05", "d1", "1", "srcA", "ch1", None, 10, "20240101"),
    ("s1", "06", "d1", "1", "srcA", "ch1", PR, 11, "20240101"),
    ("s3", "06", "d2", "1", "srcA", "ch1", None, 12, "20240101"),
    ("s7", "00", "d3", "1", "srcA", "ch1", PA, 13, "20240101"),
    ("s8", "1", "d4", "1", "srcA", "ch1", PA, 14, "20240101"),
]

EXPECTED_SOURCE_MART = {
    ("srcA", "ch1", "1", 2, 4, "20240101"),
    ("srcB", None, "2", 0, 0, "20240101"),
    ("srcA", "ch1", "1", 1, 1, "20240102"),
}

# As of 2024: PA gives age 34 (band 3), gender 1; PB gives age 18 (band 2), gender 0.
EXPECTED_CUBE_MART = {
    ("srcA", "ch1", "1", "3", 1, "990001", 1, 2, "20240101"),
    ("srcA", "ch1", "1", "2", 0, "990002", 1, 1, "20240101"),
    ("srcA", "ch1", "1", "", None, None, 1, 1, "20240101"),
    ("srcB", None, "2", "2", 0, "990002", 0, 0, "20240101"),
    ("srcA", "ch1", "1", "3", 1, "990001", 1, 1, "20240102"),
}


def small_log(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else ROWS, LOG_SCHEMA)
