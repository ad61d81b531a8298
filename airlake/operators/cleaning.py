"""Raw text lines to typed trusted readings.

Cleaning is one projection: it removes no row except in-file header lines, so
every landed line yields exactly one trusted row, bad fields becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.parsing import parse_integer, parse_local, parse_number, parse_utc
from airlake.schema import PARAMETER_ALIASES, TRUSTED_COLUMNS

# Columns of a staged raw table, in order: text kept, value and coordinates numeric.
STAGED_COLUMNS = (
    "location_id", "location_name", "parameter", "value", "unit", "datetimeUtc",
    "datetimeLocal", "timezone", "latitude", "longitude", "owner_name", "provider",
)
# Decimal places a staged (unrounded) value may carry and still be summed exactly.
STAGED_SCALE = 6

# Decimal places trusted values are rounded to before storage.
TRUSTED_SCALE = 1

# Raise it when cleaning gives other rows than before: zones built by earlier rules are then built anew.
RULES = 2


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Remove header lines repeated inside a file (``location_id`` equal to its own name)."""
    return lines.filter(~F.col("location_id").eqNullSafe(F.lit("location_id")))


def cast_types(lines: DataFrame) -> DataFrame:
    """Station id to bigint; value and coordinates to double; bad text becomes NULL."""
    return lines.withColumns({
        "location_id": parse_integer("location_id"),
        "value": parse_number("value"),
        "latitude": parse_number("latitude"),
        "longitude": parse_number("longitude"),
    })


def parse_times(lines: DataFrame) -> DataFrame:
    """Add the UTC instant and the station wall clock parsed from their text columns."""
    return lines.withColumns({
        "datetime_utc": parse_utc("datetimeUtc"),
        "datetime_local": parse_local("datetimeLocal"),
    })


def normalize_parameter(df: DataFrame, aliases: dict[str, str] = PARAMETER_ALIASES) -> DataFrame:
    """Rename raw parameter names to trusted ones; other names, case and blanks stay."""
    p = F.col("parameter")
    expr = p
    for raw, trusted in aliases.items():
        expr = F.when(p.eqNullSafe(F.lit(raw)), F.lit(trusted)).otherwise(expr)
    return df.withColumn("parameter", expr)


def round_values(df: DataFrame, scale: int | None = TRUSTED_SCALE) -> DataFrame:
    """Round ``value`` half away from zero to ``scale`` places; ``None`` keeps it as is."""
    if scale is None:
        return df
    return df.withColumn("value", F.round("value", scale))


def trusted_columns(df: DataFrame, keep=()) -> DataFrame:
    """The trusted columns in declared order, then any ``keep`` columns; raw-only columns are dropped."""
    return df.select(*TRUSTED_COLUMNS, *keep)


def clean(lines: DataFrame, scale: int | None = TRUSTED_SCALE, keep=()) -> DataFrame:
    """Full cleaning of landed lines into trusted readings (plus ``keep`` columns, such as provenance)."""
    df = drop_header_rows(lines)
    df = cast_types(df)
    df = parse_times(df)
    df = normalize_parameter(df)
    df = round_values(df, scale)
    return trusted_columns(df, keep)


def stage_rows(lines: DataFrame) -> DataFrame:
    """Raw lines as a staging table: headers dropped, value and coordinates numeric, no rounding.

    Text columns stay as written; the station flags are not kept.
    """
    body = drop_header_rows(lines)
    return body.withColumns({
        "value": parse_number("value"),
        "latitude": parse_number("latitude"),
        "longitude": parse_number("longitude"),
    }).select(*STAGED_COLUMNS)
