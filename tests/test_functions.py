"""Scalar rules: payload keys, ID-derived age and gender, age bands, day ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adwarehouse.functions import ids
from adwarehouse.functions.bands import age_band, register_age_band_function, stage_label, is_known_stage
from adwarehouse.functions.days import in_range, range_days, validate_range
from adwarehouse.functions.payload import is_strict_json_object, payload_field

# Made-up ID texts: (idcard, age as of 2024, gender, band).
ID_CASES = [
    ("99000119900101001X", 34, 1, "3"),
    ("990001200612310028", 18, 0, "2"),
    ("990001202401010010", 0, 1, ""),
    ("990001203001010010", -6, 1, ""),
    ("990001192301010020", 101, 0, ""),
    ("990001900101001", -6977, None, ""),
    ("9900011990", 34, None, "3"),
    ("ID:99000119900101001X", 34, 1, "3"),
    ("990001199", None, None, ""),
    ("", None, None, ""),
    (None, None, None, ""),
    ("９９０００１１９９０", None, None, ""),
]


def test_age_gender_band_from_idcard(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "idcard string")
    out = df.select("idcard", ids.age("idcard", 2024).alias("age"), ids.gender("idcard").alias("gender"))
    out = out.withColumn("band", age_band("age"))
    got = {r.idcard: (r.age, r.gender, r.band) for r in out.collect()}
    for idcard, age, gender, band in ID_CASES:
        assert got[idcard] == (age, gender, band), idcard


@pytest.mark.parametrize("value,band", [
    (1, "1"), (17, "1"), (18, "2"), (25, "2"), (26, "3"), (35, "3"), (36, "4"), (45, "4"),
    (46, "5"), (100, "5"), (-1, ""), (0, ""), (101, ""), (None, ""),
])
def test_age_band_edges(spark, value, band):
    row = spark.createDataFrame([(value,)], "age int").select(age_band("age").alias("b")).first()
    assert row.b == band


def test_sql_function_matches_column_rule(spark):
    name = register_age_band_function(spark, "age_band_t")
    texts = ["1", "17", "18", "100", "101", "abc", "20.5", None, "0", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "age string")
    rows = df.select("age", F.expr(f"{name}(age)").alias("sql"), age_band("age").alias("col")).collect()
    for r in rows:
        assert r.sql == r.col
    assert {r.age: r.sql for r in rows}["abc"] == ""
    assert {r.age: r.sql for r in rows}["20.5"] == ""
    ints = spark.range(0, 102).selectExpr("CAST(id AS INT) AS age")
    bad = ints.where(F.expr(f"{name}(age)") != age_band("age")).count()
    assert bad == 0


# Payload texts: (payload, value of key a).
PAYLOAD_CASES = [
    ('{"a":116.40}', "116.4"),
    ('{"a":null}', None),
    ('{"a":""}', ""),
    ('{"a":{"z": 1}}', '{"z":1}'),
    ('{"A":"x"}', None),
    ('{"a":"x","b":', None),
    ('[{"a":"x"}]', None),
    ("{'a':'x'}", "x"),
    ('{"a":"x","a":"y"}', "x"),
    ("not json", None),
    (None, None),
]


def test_payload_key_reading(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOAD_CASES], "exts string")
    got = [r.a for r in df.select(payload_field("a").alias("a")).collect()]
    assert got == [v for _, v in PAYLOAD_CASES]


def test_strict_json_object(spark):
    cases = [('{"a":1}', True), (' {"a":1}\n', True), ("{'a':1}", False), ('{"a":1', False),
             ('{"a":1} x', False), ("[1]", False), ("x", False), ('{"a":NaN}', False), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "exts string")
    got = [r.ok for r in df.select(is_strict_json_object("exts").alias("ok")).collect()]
    assert got == [v for _, v in cases]


@pytest.mark.parametrize("begin,end,days", [
    ("20240101", "20240101", ["20240101"]),
    ("20240101", "20240102", ["20240101"]),
    ("20240228", "20240301", ["20240228", "20240229"]),
    ("20231231", "20240102", ["20231231", "20240101"]),
    ("20240105", "20240101", []),
])
def test_day_ranges(spark, begin, end, days):
    assert range_days(begin, end) == days
    all_days = ["20231230", "20231231", "20240101", "20240102", "20240228", "20240229", "20240301", "20240105"]
    df = spark.createDataFrame([(d,) for d in all_days], "bdp_day string")
    assert sorted(r.bdp_day for r in df.where(in_range(begin, end)).collect()) == days


@pytest.mark.parametrize("begin,end", [("2024-01-01", "20240102"), ("20190230", "20190301"), ("20240101", None)])
def test_invalid_day_bounds_raise(begin, end):
    with pytest.raises(ValueError):
        validate_range(begin, end)


def test_stage_codes(spark):
    df = spark.createDataFrame([("01",), ("1",), (" 03",), ("06",), (None,), ("99",)], "c string")
    rows = df.select(stage_label("c").alias("l"), is_known_stage("c").alias("k")).collect()
    assert [r.l for r in rows] == ["target customer", None, None, "registration", None, None]
    assert [r.k for r in rows] == [True, False, False, True, False, False]


def test_idcard_forms(spark):
    # Made-up ID texts, including a trailing newline and full-width digits.
    cases = [(None, "missing"), ("", "empty"), ("99000119900101001X", "id18"), ("990001199001010011", "id18"),
             ("99000119900101001x", "id18"), ("990001900101001", "id15"), ("99000119900101001X\n", "other"),
             (" 99000119900101001X", "other"), ("ID:99000119900101001X", "other"), ("９９０００１９００１０１００１", "other")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "idcard string")
    got = [r.f for r in df.select(ids.idcard_form("idcard").alias("f")).collect()]
    assert got == [f for _, f in cases]
