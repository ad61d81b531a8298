"""Column layouts of the lake's zones."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Export CSV layout (15 columns), in file order.
RAW_COLUMNS = (
    "location_id", "location_name", "parameter", "value", "unit",
    "datetimeUtc", "datetimeLocal", "timezone", "latitude", "longitude",
    "country_iso", "isMobile", "isMonitor", "owner_name", "provider",
)
# Sensor-log CSV layout (12 columns): the export layout without the three station flags.
LOG_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("country_iso", "isMobile", "isMonitor"))
# Provenance of a landed line: the landing key of its file and when that copy landed.
UPLOAD_COLUMNS = ("file_path", "landed_at")

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])
LOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in LOG_COLUMNS])
LANDED_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [StructField("file_path", StringType(), True), StructField("landed_at", TimestampType(), True)]
)

# Trusted zone, in declared column order; partitioned by ``parameter``.
TRUSTED_SCHEMA = StructType([
    StructField("location_id", LongType(), True),
    StructField("location_name", StringType(), True),
    StructField("parameter", StringType(), True),
    StructField("value", DoubleType(), True),
    StructField("unit", StringType(), True),
    StructField("timezone", StringType(), True),
    StructField("latitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
    StructField("owner_name", StringType(), True),
    StructField("provider", StringType(), True),
    StructField("datetime_utc", TimestampType(), True),
    StructField("datetime_local", TimestampNTZType(), True),
])
TRUSTED_COLUMNS = tuple(f.name for f in TRUSTED_SCHEMA.fields)

# Relational station dimension.
STATION_SCHEMA = StructType([
    StructField("location_id", LongType(), True),
    StructField("location_name", StringType(), True),
    StructField("latitude", DecimalType(10, 6), True),
    StructField("longitude", DecimalType(10, 6), True),
    StructField("timezone", StringType(), True),
    StructField("country_iso", StringType(), True),
    StructField("owner_name", StringType(), True),
    StructField("provider", StringType(), True),
    StructField("is_mobile", BooleanType(), True),
    StructField("is_monitor", BooleanType(), True),
    StructField("created_at", TimestampType(), True),
])

# Relational measurement fact.
MEASUREMENT_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("location_id", LongType(), True),
    StructField("parameter", StringType(), True),
    StructField("value", DecimalType(10, 2), True),
    StructField("unit", StringType(), True),
    StructField("datetime_utc", TimestampType(), True),
    StructField("datetime_local", TimestampNTZType(), True),
    StructField("ingested_at", TimestampType(), True),
])

# The five series the sensors report, by their raw names.
KNOWN_PARAMETERS = ("pm25", "pm1", "temperature", "relativehumidity", "um003")
# Raw parameter names renamed in the trusted zone.
PARAMETER_ALIASES = {"relativehumidity": "relative_humidity"}
