"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

For every digest seen, RocksDB stores the id and locator (file and row) of the first document with that
digest. State never expires and holds no text. When a later document matches a digest, both texts are
fetched by locator and compared in full, so a hash collision never merges distinct documents.
The state is a streaming aggregate, so each task reduces its duplicates to one row before the shuffle.
"""

from collections.abc import Callable
from contextlib import ExitStack
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    raise_error,
    sha2,
    struct,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from remitlake.llm.frames import broadcast_if_small, fingerprint, text_or_empty
from remitlake.operators.joins import join_on_key
from remitlake.session import overridden
from remitlake.storage.files import Folder, to_glob_pattern
from remitlake.storage.scratch import materialize, scratch_dir
from remitlake.streaming.base import UNLIMITED_FILE_AGE_OPTIONS

_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates several megabytes of disk, regardless of its size.
    "rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class DedupStream:
    """Groups incoming documents (`doc_id`, `text`) by identical text, ignoring ASCII case.

    Args:
        source: a Parquet file or an append-only directory. Files must not change once they have landed.
        store: a dedicated directory for the stream's checkpoint and decisions. A restart resumes from it.
        digest: hashes the normalised text to bytes. A weak digest affects performance, never correctness.
        files_per_batch: the maximum number of files per micro-batch; defaults to all available files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str,
        digest: Callable[[Column], Column] = sha256,
        files_per_batch: int | None = None,
    ):
        self._spark = spark
        self._source = source
        self._store = Folder(spark, store)
        self._digest = digest
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema
        self._options = UNLIMITED_FILE_AGE_OPTIONS | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="5 minutes"`."""
        source_df = (
            self._spark.readStream.schema(self._schema)
            .options(**self._options)
            .parquet(to_glob_pattern(self._source))
        )
        # Both branches reuse this exchange, so each text is read and hashed once.
        entries = self._arrivals(source_df).repartition("entry")
        timestamped = entries.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(struct("batch_time", "entry"))["entry"].alias("first")
        )
        writer = entries.unionByName(
            state, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._publish).option(
            "checkpointLocation", self._store.path("state")
        )
        with ExitStack() as stack:
            for key, value in _STATE_STORE_CONFIG.items():
                stack.enter_context(
                    overridden(
                        self._spark, f"spark.sql.streaming.stateStore.{key}", value
                    )
                )
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def decisions(self) -> DataFrame:
        """Return one row per processed document. Later batches never modify these rows.

        `entry` holds the document's id and locator, and `first` those of the first document with its `digest`.
        `variant` is null if the two texts are equal; on a hash collision it is the normalised text.
        """
        empty_df = self._arrivals(self._files()).limit(0)
        empty_df = empty_df.withColumns(
            {"first": col("entry"), "variant": lit(None).cast("string")}
        )
        paths = [
            self._store.path(self._store.read_text(marker))
            for marker in self._store.find("published/*.txt")
        ]
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def groups(self) -> DataFrame:
        """Return one row per processed document: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.

        Exactly one row is kept per group, even if rows are identical: the one with the largest id, nulls last.
        Null text is treated as empty, and texts are compared in full regardless of length. Other columns
        are ignored, and an empty source returns no rows.
        """
        members = self.decisions().select(
            struct("digest", "variant").alias("group"), "entry"
        )
        survivors = members.groupBy("group").agg(
            F.max("entry").alias("keeper"), count("*").alias("group_size")
        )
        return members.join(materialize(survivors), "group").select(
            "entry.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("entry.locator") == col("keeper.locator")).alias("kept"),
            "group.digest",
            "entry.locator",
        )

    def _files(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _arrivals(self, source_df: DataFrame) -> DataFrame:
        entry = struct("doc_id", _row_locator(source_df).alias("locator"))
        return source_df.select(
            self._digest(_normalized_text()).alias("digest"), entry.alias("entry")
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's decisions idempotently. Replaying a published batch after a crash only restores the state."""
        marker = f"published/{batch_id:012d}.txt"
        output_dir = f"decisions/{batch_id}_{uuid4().hex}"
        staging_dir = scratch_dir(self._spark, "batch")
        batch_df.write.parquet(staging_dir)
        if self._store.exists(marker):
            return
        staged_df = self._spark.read.schema(batch_df.schema).parquet(staging_dir)
        state = staged_df.filter("first IS NOT NULL").select("digest", "first")
        entries = materialize(
            staged_df.filter("first IS NULL")
            .select("digest", "entry")
            .join(state, "digest")
        )
        collisions = self._collisions(entries.filter("entry.locator <> first.locator"))
        entries.join(collisions, "entry", "left").write.parquet(
            self._store.path(output_dir)
        )
        self._store.create_text(marker, output_dir)

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return the digest matches whose text differs from that of the first document with the same digest.

        Documents are first counted by full text, which allows map-side aggregation of duplicates. They are
        compared row by row only for digests whose document count is not accounted for by a single text.
        """
        text_counts = (
            self._fetch(matches)
            .groupBy("text")
            .count()
            .withColumn("digest", self._digest(col("text")))
        )
        digest_counts = matches.groupBy("digest").agg((count("*") + 1).alias("count"))
        # Use a null-safe join: with plain equality, Spark would rehash every text in the files just to check for null.
        suspect_digests = materialize(
            join_on_key(
                digest_counts,
                text_counts,
                ["digest", "count"],
                "left_anti",
                nulls_match=True,
            )
        )
        if suspect_digests.isEmpty():
            return matches.select("entry", lit("").alias("variant")).limit(0)
        matches = matches.join(suspect_digests, "digest", "left_semi")
        texts = materialize(self._fetch(matches))
        for side in ("entry", "first"):
            side_texts = texts.toDF(f"{side}_at", f"{side}_text")
            matches = matches.join(
                side_texts, col(f"{side}.locator") == col(f"{side}_at"), "left"
            )
        missing_file_error = raise_error(
            "a file that held a document has been removed or rewritten"
        )
        is_collision = coalesce(
            col("entry_text") != col("first_text"), missing_file_error
        )
        return matches.filter(is_collision).select(
            "entry", col("entry_text").alias("variant")
        )

    def _fetch(self, matches: DataFrame) -> DataFrame:
        """Look up the normalised texts for both sides of each match by locator, opening only the referenced files."""
        locators = matches.select(
            explode(array("entry.locator", "first.locator")).alias("locator")
        )
        paths = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        source_df = self._files().filter(col("_metadata.file_path").isin(paths))
        texts = source_df.select(_row_locator(source_df).alias("locator"), "text")
        locator_hashes = broadcast_if_small(
            locators.select(xxhash64("locator").alias("wanted")).distinct()
        )
        matched_texts = texts.join(
            locator_hashes, xxhash64("locator") == col("wanted"), "left_semi"
        )
        return matched_texts.select("locator", _normalized_text().alias("text"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `DedupStream.groups` keeps, with all their columns.

    A Parquet table is streamed in place. Any other input is first staged as Parquet files.
    """
    spark = documents.sparkSession
    if not (source := _get_parquet_path(documents)):
        source = scratch_dir(spark, "landing")
        documents.write.parquet(source, compression="zstd")
        documents = spark.read.parquet(source)
    stream = DedupStream(spark, source, scratch_dir(spark, "exact_dedup"))
    stream.catch_up()
    duplicate_keys = materialize(
        stream.groups().filter("NOT kept").select(fingerprint("locator").alias("at"))
    )
    keyed_df = documents.select(
        struct("*").alias("row"), fingerprint(_row_locator(documents)).alias("at")
    )
    return keyed_df.join(broadcast_if_small(duplicate_keys), "at", "left_anti").select(
        "row.*"
    )


def _get_parquet_path(df: DataFrame) -> str | None:
    """Return the source path if `df` is a full, untransformed scan of a Parquet file or directory, otherwise None."""
    files = df.inputFiles()
    is_scan = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if not (is_scan and files and all(file.endswith(".parquet") for file in files)):
        return None
    location = unquote(
        files[0] if len(files) == 1 else commonprefix(files).rpartition("/")[0]
    )
    full_scan = df.sparkSession.read.schema(df.schema).parquet(location)
    return location if sorted(full_scan.inputFiles()) == sorted(files) else None


def _normalized_text() -> Column:
    return translate(text_or_empty(), ascii_uppercase, ascii_lowercase)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
