"""Spark-native analytics for air-quality sensor readings.

Raw CSV exports land in a lake; the library cleans them into a typed,
parameter-partitioned trusted zone and answers descriptive questions about
them (hourly and day/night profiles, limit exceedance, correlations and
linear trends) with DataFrame and SQL operations only.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
