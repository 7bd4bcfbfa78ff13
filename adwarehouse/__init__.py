"""Ad-delivery log warehouse on Spark.

The raw delivery log (one row per session and stage reached, partitioned by
load day ``bdp_day``) is split into subject tables (target customers,
exposures, clicks, registrations) and aggregated into daily marts and
reports. Everything is built from DataFrame transforms over built-in Spark
expressions; jobs write partitioned tables and replace only the days they
were asked to rebuild.
"""

__all__ = ["schema"]
