"""Size estimates from file statistics, used to decide whether avoiding a shuffle is worth extra passes."""

from pyspark.sql import DataFrame


def is_small(df: DataFrame) -> bool:
    """Return whether Spark would broadcast `df`. Reads no data; the result only affects plan selection."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
