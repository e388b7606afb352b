"""Size thresholds above which operators switch from a simple plan to a scalable one.

Both are Spark session settings. They affect the execution plan, never the result.
"""

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES_KEY = "spark.keelwatch.maxBroadcastBytes"
MAX_GROUP_ROWS_KEY = "spark.keelwatch.maxGroupRows"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a lookup table to broadcast. Defaults to 64 MiB."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a group processed in a single task. Defaults to 50,000."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "50000"))
