"""A warehouse: a catalog database holding the subject tables and marts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adwarehouse import schema as S
from adwarehouse.sources import tables

LEDGER_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField(S.DAY, T.StringType()),
])

# Table key -> schema of every table a warehouse may hold.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_log": S.LOG_SCHEMA,
    "customer": S.CUSTOMER_SCHEMA,
    "exposure": S.EVENT_SCHEMA,
    "click": S.EVENT_SCHEMA,
    "register": S.REGISTER_SCHEMA,
    "customer_sources": S.SOURCE_MART_SCHEMA,
    "customer_cube": S.CUBE_MART_SCHEMA,
    "run_ledger": LEDGER_SCHEMA,
}

SUBJECT_TABLES = ["customer", "exposure", "click", "register"]
MART_TABLES = ["customer_sources", "customer_cube"]


@dataclass
class Warehouse:
    """Names and locations of the warehouse tables.

    ``root`` is a shared folder (for instance under the cluster's checkpoint
    or warehouse directory); each table lives in ``root/<key>`` as an
    external table, so a restarted application finds the days already
    written. Without a root the tables are managed by the catalog.

    The four subject tables lie side by side in ``subjects_folder``, each in
    the folder of its value of ``subject``, so that one job can write them all.
    """

    spark: SparkSession
    database: str = "adw"
    root: str | None = None
    _ready: set = field(default_factory=set)

    def __post_init__(self) -> None:
        tables.create_database(self.spark, self.database,
                               f"{self.root}/_db" if self.root else None)

    def name(self, key: str) -> str:
        return f"{self.database}.{key}"

    @property
    def subjects_folder(self) -> str:
        return (self.root or self.spark.catalog.getDatabase(self.database).locationUri).rstrip("/") + "/subjects"

    def folder(self, key: str) -> str | None:
        if key in SUBJECT_TABLES:
            return f"{self.subjects_folder}/{S.SUBJECT}={key}"
        return f"{self.root}/{key}" if self.root else None

    def table(self, key: str, schema: T.StructType | None = None,
              partition_by: str | None = S.DAY) -> str:
        """Qualified name of table ``key``, created on first use."""
        name = self.name(key)
        if key not in self._ready:
            tables.ensure_table(
                self.spark, name, schema or TABLE_SCHEMAS[key], self.folder(key), partition_by)
            self._ready.add(key)
        return name

    def read(self, key: str) -> DataFrame:
        return self.spark.table(self.table(key))
