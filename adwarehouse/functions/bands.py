"""Age bands and stage codes as Spark expressions and a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adwarehouse.schema import AGE_BANDS, STAGE_CODES, UNKNOWN_BAND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: str | Column) -> Column:
    """Band code of an int (or integer text) age; '' when unknown, never NULL.

    Text that is not a whole number gives ''. Built as a CASE expression so it
    stays inside whole-stage code generation.
    """
    a = _col(age).try_cast("int")
    expr = None
    for code, _, lo, hi in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr.otherwise(UNKNOWN_BAND)


def age_band_sql(arg: str = "age") -> str:
    """The same rule as a SQL CASE over a string argument."""
    cases = " ".join(
        f"WHEN try_cast({arg} AS INT) BETWEEN {lo} AND {hi} THEN '{code}'"
        for code, _, lo, hi in AGE_BANDS
    )
    return f"CASE {cases} ELSE '{UNKNOWN_BAND}' END"


def register_age_band_function(spark: SparkSession, name: str = "age_band") -> str:
    """Register the band rule as a temporary SQL function ``name(age)``.

    Declared over STRING so that both int and text ages are accepted; it is a
    SQL function, so Catalyst inlines it instead of calling Python.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age STRING) "
        f"RETURNS STRING RETURN {age_band_sql('age')}"
    )
    return name


def _lookup(pairs: list[tuple[str, str | None]], key: Column) -> Column:
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*flat), key)


def stage_label(code: str | Column) -> Column:
    """English label of a stage code; NULL for codes outside the list."""
    return _lookup([(c, label) for c, label, _ in STAGE_CODES], _col(code))


def stage_subject(code: str | Column) -> Column:
    """Subject table a stage feeds ('customer', 'exposure', ...) or NULL."""
    return _lookup([(c, subj) for c, _, subj in STAGE_CODES], _col(code))


def is_known_stage(code: str | Column) -> Column:
    """True for the seven known codes, exactly as written; false for NULL."""
    return F.coalesce(_col(code).isin([c for c, _, _ in STAGE_CODES]), F.lit(False))


def band_label(code: str | Column) -> Column:
    """Label of an age band code; NULL for '' and unknown codes."""
    return _lookup([(c, label) for c, label, _, _ in AGE_BANDS], _col(code))
