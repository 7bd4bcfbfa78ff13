"""Column names, schemas and code lists of the delivery warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

DAY = "bdp_day"
SESSION = "delivery_session"
STATUS = "delivery_status"
DEVICE = "device_num"
#: Names the table of a row where rows of several subject tables are together.
SUBJECT = "subject"

# The six columns every subject table starts with, in stored order.
BASE_COLUMNS = [SESSION, STATUS, DEVICE, "device_type", "sources", "channels"]

LOG_COLUMNS = BASE_COLUMNS + ["exts", "ct", DAY]

LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BASE_COLUMNS + ["exts"]]
    + [T.StructField("ct", T.LongType()), T.StructField(DAY, T.StringType())]
)

# Stage codes of the delivery process: code, English label, subject table fed.
STAGE_CODES = [
    ("00", "non-target", None),
    ("01", "target customer", "customer"),
    ("02", "bid", None),
    ("03", "exposure", "exposure"),
    ("04", "click", "click"),
    ("05", "arrival", None),
    ("06", "registration", "register"),
]
KNOWN_STAGES = [code for code, _, _ in STAGE_CODES]

CUSTOMER, BID, EXPOSURE, CLICK, ARRIVAL, REGISTER = "01", "02", "03", "04", "05", "06"
NON_TARGET = "00"

# Age bands: code, label, first age, last age (both inclusive).
# Ages outside 1..100, NULL or non-numeric ages get the empty band ''.
AGE_BANDS = [
    ("1", "under 18", 1, 17),
    ("2", "18-25", 18, 25),
    ("3", "26-35", 26, 35),
    ("4", "36-45", 36, 45),
    ("5", "over 45", 46, 100),
]
UNKNOWN_BAND = ""

# Payload keys lifted into the customer subject, in stored order.
CUSTOMER_PAYLOAD_KEYS = [
    "idcard", "area_code", "longitude", "latitude",
    "matter_id", "model_code", "model_version", "aid",
]
# All payload keys the warehouse knows about.
KNOWN_PAYLOAD_KEYS = CUSTOMER_PAYLOAD_KEYS + ["user_register"]

CUSTOMER_COLUMNS = BASE_COLUMNS + [
    "idcard", "age", "gender", "area_code", "longitude", "latitude",
    "matter_id", "model_code", "model_version", "aid", "ct", DAY,
]
EVENT_COLUMNS = BASE_COLUMNS + ["ct", DAY]
REGISTER_COLUMNS = ["user_id"] + BASE_COLUMNS + ["ct", DAY]

TRAFFIC_DIMS = ["sources", "channels", "device_type"]
DEMOGRAPHIC_DIMS = ["age_range", "gender", "area_code"]
CUBE_DIMS = TRAFFIC_DIMS + DEMOGRAPHIC_DIMS

SOURCE_MART_COLUMNS = TRAFFIC_DIMS + ["user_count", "total_count", DAY]
CUBE_MART_COLUMNS = CUBE_DIMS + ["user_count", "total_count", DAY]

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()


def struct(columns: list[str], types: dict[str, T.DataType] | None = None) -> T.StructType:
    """Schema with string columns except those named in ``types``."""
    types = {"ct": _L, "age": _I, "gender": _I, "user_count": _L, "total_count": _L,
             **(types or {})}
    return T.StructType([T.StructField(c, types.get(c, _S)) for c in columns])


CUSTOMER_SCHEMA = struct(CUSTOMER_COLUMNS)
EVENT_SCHEMA = struct(EVENT_COLUMNS)
REGISTER_SCHEMA = struct(REGISTER_COLUMNS)
SOURCE_MART_SCHEMA = struct(SOURCE_MART_COLUMNS)
CUBE_MART_SCHEMA = struct(CUBE_MART_COLUMNS)
