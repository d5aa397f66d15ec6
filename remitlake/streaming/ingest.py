"""Parse payment CSV lines into typed records as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from remitlake.operators.merge import merge
from remitlake.session import run_concurrently
from remitlake.sources.loads import SOURCE_LAYOUTS
from remitlake.storage.store import Table, TableVersion
from remitlake.streaming.base import StreamJob


class RemittanceIngest(StreamJob):
    """Appends each payment line exactly once, to either the typed table or the rejects table.

    Both tables are committed atomically with the batch ID, so a replayed micro-batch is skipped.
    """

    feeds = ("extract_lines",)
    table = Table("live", "remittances")
    rejects = Table("live", "rejected_remittance_lines")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.filter(col("source_name") == "payments")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        current_version = self.store.current(self.table)
        if current_version and current_version.progress["batch_id"] >= batch_id:
            return
        layout = SOURCE_LAYOUTS["payments"]
        dfs_by_table = {
            self.table: layout.accepted(batch_df).select(
                "line_id", "file_name", *layout.columns
            ),
            self.rejects: layout.rejected(batch_df),
        }
        versions = run_concurrently(
            self.spark,
            (partial(self._append, *entry) for entry in dfs_by_table.items()),
        )
        self.store.publish(
            *(version.with_progress(batch_id=batch_id) for version in versions)
        )

    def _append(self, table: Table, df: DataFrame) -> TableVersion:
        return merge(self.store, table, self.store.write(table, df))


class RemittanceFileIngest(RemittanceIngest):
    """Ingests payment CSV files directly instead of from a table of their lines. `line_id` is always null."""

    feeds = ("payments_csv",)

    def open_feed(self, reader: DataStreamReader, feed: str, folder: str) -> DataFrame:
        return reader.text(folder).selectExpr(
            "CAST(NULL AS BIGINT) AS line_id",
            "'payments' AS source_name",
            "_metadata.file_name",
            "value AS line",
        )
