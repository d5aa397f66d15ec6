"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from remitlake.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory.

    Only a local session may fall back to a temporary directory; on a cluster, other nodes
    could not access it.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        base_dir = _get_process_temp_dir()
    return f"{base_dir.rstrip('/')}/remitlake/{sc.applicationId}/{label}_{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse and truncate its lineage.

    Uses Parquet rather than a checkpoint so that downstream reads get column pruning and the
    optimizer has accurate size statistics.
    """
    path = scratch_dir(df.sparkSession, "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_process_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='remitlake-')}"
