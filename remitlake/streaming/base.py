"""Shared source reading, checkpointing and trigger logic for the streaming jobs.

Loads can arrive months late and out of order, so no job uses a watermark. Per-claim and per-payment
state therefore never expires, and is kept in stored tables rather than on the executors. These tables are
sorted, so each micro-batch reads only the key ranges it needs and writes only the rows for its own keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from remitlake.sources.schemas import LOADED_AT, schema_of
from remitlake.storage.store import Table, TableStore

FILES_PER_BATCH = 10_000
# By default, Spark ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class LoadPeriod(NamedTuple):
    """A range of load dates from `start` (inclusive) to `end` (exclusive). Either side may be unbounded."""

    start: date | None = None
    end: date | None = None

    def restrict(self, df: DataFrame) -> DataFrame:
        for comparison, bound in zip((">=", "<"), self, strict=True):
            df = (
                df.filter(f"{LOADED_AT} {comparison} TIMESTAMP_NTZ '{bound}'")
                if bound
                else df
            )
        return df

    @property
    def suffix(self) -> str:
        return "".join(
            f"_{label}_{bound}"
            for label, bound in zip(("from", "before"), self, strict=True)
            if bound
        )


class StreamJob(ABC):
    """Base class for jobs that update `table` as Parquet files arrive in the landing folders of the raw `feeds`."""

    feeds: ClassVar[tuple[str, ...]]
    table: ClassVar[Table]
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def open_feed(self, reader: DataStreamReader, feed: str, folder: str) -> DataFrame:
        return reader.schema(schema_of(feed)).parquet(folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches are passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch atomically. Must be idempotent, as Spark replays the batch after a failure."""

    def start(
        self,
        folders: Mapping[str, str],
        *,
        every: str | None = None,
        period: LoadPeriod = LoadPeriod(),
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Resume from the period's checkpoint. Trigger at the interval `every` if set, otherwise stop once caught up."""
        options = {"maxFilesPerTrigger": files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS}
        streams = (
            self.open_feed(
                self.spark.readStream.options(**options), feed, folders[feed]
            )
            for feed in self.feeds
        )
        writer = (
            self.transform(*map(period.restrict, streams))
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.store.root.path(f"_checkpoints/{self.table.name}{period.suffix}"),
            )
            .foreachBatch(self._absorb_cached)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(
        self, folders: Mapping[str, str], period: LoadPeriod = LoadPeriod()
    ) -> None:
        """Process all available files, blocking until done."""
        self.start(folders, period=period).awaitTermination()

    def _absorb_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache the micro-batch during `absorb` so that multiple actions read its files only once."""
        try:
            self.absorb(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()
