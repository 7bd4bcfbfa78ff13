"""Reading the JSON payload column ``exts``.

A payload key is read with ``get_json_object``: it yields NULL for a NULL or
broken payload, a payload that is not a JSON object, a missing key or a JSON
null; it keeps ``''``; nested values come back as their JSON text; a repeated
key gives its first value; single quotes are accepted as double quotes and
key case matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = "exts"

# Strict JSON reading: no single quotes, no NaN/Infinity, nothing lenient.
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def payload_field(key: str, payload: str | Column = PAYLOAD) -> Column:
    """Text of top-level payload key ``key`` (see module notes)."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.get_json_object(col, f"$.{key}")


def payload_fields(keys: list[str], payload: str | Column = PAYLOAD) -> list[Column]:
    """One aliased column per key, in the given order (one parse per key)."""
    return [payload_field(k, payload).alias(k) for k in keys]


def with_payload_fields(df: DataFrame, keys: list[str], payload: str = PAYLOAD) -> DataFrame:
    """Add one text column per payload key, parsing each payload once.

    ``json_tuple`` reads all keys in one pass but keeps the last value of a
    repeated key; rows whose payload repeats a key (found from its key list)
    are read with ``get_json_object`` instead, so every row gets the first
    value. Other results are the same as :func:`payload_field`.
    """
    if len(keys) == 1:
        return df.withColumn(keys[0], payload_field(keys[0], payload))
    tmp = [f"_payload_{i}" for i in range(len(keys))]
    names = F.json_object_keys(F.col(payload))
    repeated = F.size(names) != F.size(F.array_distinct(names))
    # The flag is computed below the generator, so a later filter refers to it
    # as a column instead of inlining the key-list parse once per use.
    flagged = df.withColumn("_payload_repeats", repeated)
    parsed = flagged.select("*", F.json_tuple(F.col(payload), *keys).alias(*tmp))
    fixed = [F.when(F.col("_payload_repeats"), payload_field(k, payload)).otherwise(F.col(c)).alias(k)
             for k, c in zip(keys, tmp)]
    return parsed.select(*[F.col(c) for c in df.columns], *fixed)


def strict_payload_map(payload: str | Column = PAYLOAD, values: str = "string") -> Column:
    """The payload parsed under strict JSON as a map from keys to ``values``.

    NULL unless the text is exactly one JSON object; repeated keys stay as
    repeated entries in document order. Read as the only element of an array,
    as the parser would ignore text behind a lone object.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), f"array<map<string,{values}>>", _STRICT)
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def is_strict_json_object(payload: str | Column = PAYLOAD) -> Column:
    """True when the payload is exactly one JSON object under strict JSON.

    Single quotes, truncation, trailing text and non-JSON are all false;
    NULL payloads give NULL.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.when(col.isNotNull(), strict_payload_map(col).isNotNull())
