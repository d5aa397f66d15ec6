"""Streaming volume and data quality metrics for the transaction feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from remitlake.functions.dates import days_between
from remitlake.operators.merge import merge
from remitlake.operators.stack import union_by_name
from remitlake.session import overridden
from remitlake.sources.schemas import LOADED_AT, get_id_column
from remitlake.storage.store import Table
from remitlake.streaming.base import StreamJob

STATE_PARTITIONS = 2
LATE_AFTER_DAYS = 7
EVENT_DATES = {
    "claims": "submission_date",
    "payments": "payment_date",
    "denials": "denial_date",
}


class LoadMonitor(StreamJob):
    """Counts total rows, missing IDs, missing event dates and late-arriving rows per feed and load date.

    Spark's state store holds the counts, three small rows per day. Each micro-batch upserts the rows that changed.
    """

    feeds = tuple(EVENT_DATES)
    table = Table("live", "load_monitor", ("source_name", "load_date"))
    output_mode = "update"

    def transform(self, *streams: DataFrame) -> DataFrame:
        events_df = union_by_name(
            df.select(
                lit(feed).alias("source_name"),
                isnull(get_id_column(feed)).alias("lacks_id"),
                col(EVENT_DATES[feed]).alias("event_date"),
                col(LOADED_AT).cast("date").alias("load_date"),
                LOADED_AT,
            )
            for feed, df in zip(self.feeds, streams, strict=True)
        )
        return events_df.groupBy("source_name", "load_date").agg(
            count("*").alias("row_count"),
            count_if("lacks_id").alias("missing_id_rows"),
            count_if(isnull("event_date")).alias("undated_rows"),
            count_if(days_between("event_date", "load_date") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )

    def start(self, folders: Mapping[str, str], **options) -> StreamingQuery:
        # A query keeps one state store per shuffle partition for its lifetime, so a cluster-sized
        # partition count would leave thousands of them idle.
        with overridden(
            self.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
        ):
            return super().start(folders, **options)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.publish(
            merge(self.store, self.table, self.store.write(self.table, batch_df))
        )
