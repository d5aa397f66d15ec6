"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even when doing so adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Base broadcast decisions on estimated in-memory size rather than Parquet file size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # The JVM does not JIT-compile methods above this size, which codegen for the widest marts would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each Arrow batch sent to a Python worker is held in several copies outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def build_session(
    app_name: str = "remitlake", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint directory come from the cluster config."""
    options = {
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column expression slows plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A refresh has several hundred stages, and most of their generated code can be reused from the cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        **(conf or {}),
    }
    return apply_default_conf(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the config defaults that the jobs rely on, without overriding values already set on the session."""
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle executors.

    All actions run to completion before the first failure, in submission order, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one built from a list, it has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
