"""Jobs that run each corpus operator with production parameters over a full table in the source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
)

from remitlake.llm.embedding_dedup import find_embedding_components
from remitlake.llm.exact_dedup import DedupStream
from remitlake.llm.frames import text_or_empty
from remitlake.llm.html_extraction import extract_main_text
from remitlake.llm.licenses import format_labels, scan_licenses
from remitlake.llm.mixing import MixtureConfig, assign_cyclic_weights, select_blocks
from remitlake.llm.near_dedup import find_near_duplicate_clusters
from remitlake.llm.packing import pack_pieces
from remitlake.llm.quality import fit_quality_classifier
from remitlake.llm.sharding import assign_shards, shard_for_key
from remitlake.llm.tokens import tokenize_and_chunk, default_tokenizer_file
from remitlake.llm.toxicity import fit_toxicity_filter
from remitlake.session import apply_default_conf
from remitlake.storage.scratch import materialize, scratch_dir

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
RECORD_HEADER_BYTES = 16


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels. The `base` columns cover only matches of kind "phrase"."""
    scanned_df = scan_licenses(read_table(spark, source_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match.kind == "phrase")
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        "labels",
        "score",
    )


def exact_duplicates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Reruns with the same `output_dir` process only new files."""
    state_dir = output_dir or scratch_dir(spark, "exact_dedup")
    stream = DedupStream(
        apply_default_conf(spark), f"{source_dir}/documents.parquet", state_dir
    )
    stream.catch_up()
    return (
        stream.groups()
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest", "locator")
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(
        read_table(spark, source_dir, "documents"), tokenizer_file
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mixture."""
    documents_df = read_table(spark, source_dir, "documents")
    selected_df = select_blocks(documents_df, build_default_mixture(documents_df))
    return selected_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_duplicates(
    spark: SparkSession, source_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its connected component."""
    return find_embedding_components(
        read_table(spark, source_dir, "embeddings"), threshold
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity. `predicted` uses a 0.5 threshold; `rejected` uses a per-language one."""
    documents_df = read_table(spark, source_dir, "documents")
    scored_df = fit_toxicity_filter(
        documents_df, load_training_labels(spark, source_dir, "toxic")
    ).score(documents_df)
    return scored_df.select(*_prediction_columns(0.5), "threshold", "rejected")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, with blocks separated by a blank line."""
    extracted_df = extract_main_text(read_table(spark, source_dir, "pages"))
    texts_df = extracted_df.select(
        "page_id", "url", array_join("blocks", "\n\n").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_clusters(
        read_table(spark, source_dir, "documents")
    ).drop("text_key")


def document_shards(
    spark: SparkSession, source_dir: str, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot by key. `grown_shard` is its shard after adding one more shard."""
    text_bytes = text_or_empty().cast("binary")
    size = octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES
    documents_df = read_table(spark, source_dir, "documents")
    records_df = materialize(
        documents_df.select(
            "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
        )
    )
    assigned_df = assign_shards(
        records_df.withColumn("law", lit("key")), shards, ties=["text_crc32"]
    )
    return assigned_df.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), shards + 1)
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. The 0.3 threshold favors keeping documents."""
    documents_df = read_table(spark, source_dir, "documents")
    scored_df = fit_quality_classifier(
        documents_df, load_training_labels(spark, source_dir, "quality")
    ).score(documents_df)
    return scored_df.select(*_prediction_columns(0.3), "margin")


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return apply_default_conf(spark).read.parquet(f"{source_dir}/{table_name}.parquet")


def load_training_labels(
    spark: SparkSession, source_dir: str, label_col: str
) -> DataFrame:
    """Load `doc_id` and `label` (from `label_col`) from the labels table, excluding the 20% holdout set."""
    return (
        read_table(spark, source_dir, "labels")
        .filter(~_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def build_default_mixture(documents_df: DataFrame) -> MixtureConfig:
    """Build the default mixture: source weights cycling 5, 2, 1, at 1.5x corpus size, using each word at most twice."""
    return MixtureConfig(
        assign_cyclic_weights(documents_df, (5, 2, 1)), volume=1.5, max_repeats=2
    )


def build_packing_manifest(
    documents_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing token IDs with a checksum to avoid shuffling them."""
    chunks_df = tokenize_and_chunk(
        documents_df,
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _held_out() -> Column:
    """Flag a deterministic 20% holdout by `doc_id` hash. Null IDs are not held out, but never match a label."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        _held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
