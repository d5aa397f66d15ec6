"""Load delivered CSV files into the typed source and lookup tables."""

import re
from collections.abc import Collection, Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from remitlake.functions.labels import first_match
from remitlake.operators.joins import anti_join
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import get_first_per_key
from remitlake.operators.merge import merge
from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df, run_concurrently
from remitlake.sources.csv_records import CsvLayout
from remitlake.sources.reader import LOOKUP_LAYER, RAW_LAYER
from remitlake.sources.schemas import (
    LINE_KEY,
    LOADED_AT,
    LOOKUP_TEXT_LIMITS,
    LOOKUP_SCHEMAS,
    SOURCE_SCHEMAS,
    get_id_column,
)
from remitlake.storage.scratch import scratch_dir
from remitlake.storage.store import Table, TableStore, TableVersion

REJECTED_LINES = "rejected_lines"

SOURCE_LAYOUTS = {name: CsvLayout(columns) for name, columns in SOURCE_SCHEMAS.items()}
LOOKUP_LAYOUTS = {
    name: CsvLayout(columns, LOOKUP_TEXT_LIMITS)
    for name, columns in LOOKUP_SCHEMAS.items()
}
# Appends require the load timestamp because it is part of the deduplication key.
APPEND_LAYOUTS = {
    name: CsvLayout(columns, required=[LOADED_AT])
    for name, columns in SOURCE_SCHEMAS.items()
}

_TABLE_FILE_PATTERN = (
    rf"\A({'|'.join([*SOURCE_SCHEMAS, *LOOKUP_SCHEMAS])})(?:_.*)?\.csv(?:\.\w+)?$"
)


def read_delivery(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> DataFrame:
    """Read the lines for the given tables from a folder of files named `<table>.csv` or `<table>_<any>.csv`.

    A file name that matches no known table raises an error, since skipping the file would lose its records.
    """
    raw_lines = spark.read.text(folder, recursiveFileLookup=True)
    file_names = (path.rpartition("/")[2] for path in raw_lines.inputFiles())
    if unknown_files := sorted(
        name for name in file_names if not re.match(_TABLE_FILE_PATTERN, name)
    ):
        raise ValueError(
            f"these files of the delivery are named after no table: {', '.join(unknown_files)}"
        )
    file_name = col("_metadata.file_name")
    source_name = regexp_extract(file_name, _TABLE_FILE_PATTERN, 1)
    return raw_lines.filter(source_name.isin(*tables)).select(
        monotonically_increasing_id().alias("line_id"),
        source_name.alias("source_name"),
        file_name.alias("file_name"),
        col("value").alias("line"),
    )


class ValidatedLines:
    """CSV lines validated in one pass and staged by target table, so each table reads only its own partition."""

    def __init__(self, lines: DataFrame, layouts: Mapping[str, CsvLayout]):
        self._layouts = layouts
        layout_cases = [
            (col("source_name") == name, layout) for name, layout in layouts.items()
        ]
        is_record = first_match(
            ((condition, layout.is_record()) for condition, layout in layout_cases),
            lit(True),
        )
        reject_reason = first_match(
            ((condition, layout.fault()) for condition, layout in layout_cases),
            "unknown source",
        )
        target_table = when(isnull("reject_reason"), col("source_name")).otherwise(
            REJECTED_LINES
        )
        validated_df = (
            lines.filter(is_record)
            .withColumn("reject_reason", reject_reason)
            .withColumn("verdict", target_table)
        )
        staging_dir = scratch_dir(lines.sparkSession, "lines")
        validated_df.write.partitionBy("verdict").parquet(staging_dir)
        self._judged = lines.sparkSession.read.schema(validated_df.schema).parquet(
            staging_dir
        )

    def accepted(self, table: str) -> DataFrame:
        """Return a table's well-formed lines, parsed into typed columns."""
        valid_lines = self._judged.filter(col("verdict") == table)
        return self._layouts[table].typed(valid_lines.drop("verdict", "reject_reason"))

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their `reject_reason`, including lines for unknown tables."""
        return self._judged.filter(col("verdict") == REJECTED_LINES).drop("verdict")

    def as_tables(self, layer: str) -> dict[Table, DataFrame]:
        typed_tables = {
            Table(layer, name): self.accepted(name).select(*layout.columns)
            for name, layout in self._layouts.items()
        }
        return {**typed_tables, Table(layer, REJECTED_LINES): self.rejected()}


def load_sources(lines: DataFrame, store: TableStore, layer: str = RAW_LAYER) -> None:
    """Atomically replace the seven source tables and their rejected-lines table."""
    store.replace(ValidatedLines(lines, SOURCE_LAYOUTS).as_tables(layer))


def append_sources(delivery: ValidatedLines, store: TableStore) -> DataFrame:
    """Atomically append new records to the seven source tables and new rejected lines to their table.

    Records are deduplicated by ID and load timestamp, keeping the earliest line within a delivery, so
    reloading a delivery is idempotent. Returns the appended, duplicate and rejected row counts per source.
    """

    def append_new_rows(
        table_name: str, df: DataFrame, key_columns: list[str]
    ) -> tuple[TableVersion, int]:
        table = Table(RAW_LAYER, table_name)
        if store.current(table):
            existing_df = KeySet(df, key_columns, nulls_match=True).keep(
                store.read(table)
            )
            df = anti_join(df, existing_df, key_columns, nulls_match=True)
        staged_version = store.write(table, df)
        return merge(store, table, staged_version), store.scan(staged_version).count()

    def append_records(source: str) -> tuple[TableVersion, int, int]:
        records = delivery.accepted(source)
        key_columns = [
            *(LINE_KEY if source == "claims" else [get_id_column(source)]),
            LOADED_AT,
        ]
        deduplicated_df = get_first_per_key(
            records, key_columns, asc("line_id")
        ).select(*SOURCE_SCHEMAS[source])
        version, appended_count = append_new_rows(source, deduplicated_df, key_columns)
        return version, appended_count, records.count() - appended_count

    append_rejected = partial(
        append_new_rows,
        REJECTED_LINES,
        delivery.rejected(),
        ["source_name", "file_name", "line"],
    )
    results = run_concurrently(
        store.spark,
        [
            *(partial(append_records, source) for source in SOURCE_SCHEMAS),
            append_rejected,
        ],
    )
    store.publish(*(version for version, *_ in results))
    malformed_df = delivery.rejected().filter(col("source_name").isin(*SOURCE_SCHEMAS))
    rejected_counts = dict(malformed_df.groupBy("source_name").count().collect())
    rows = (
        (name, *counts, rejected_counts.get(name, 0))
        for name, (_, *counts) in zip(SOURCE_SCHEMAS, results, strict=False)
    )
    schema = "source_name string, appended_rows long, duplicate_rows long, rejected_rows long"
    return create_local_df(store.spark, rows, schema)


def load_lookups(lines: DataFrame, store: TableStore) -> DataFrame:
    """Atomically replace the two lookups and their rejected lines; return each line's validation result."""
    delivery = ValidatedLines(lines, LOOKUP_LAYOUTS)
    store.replace(delivery.as_tables(LOOKUP_LAYER))
    lookup_columns = [name for columns in LOOKUP_SCHEMAS.values() for name in columns]
    results_df = union_by_name(
        [
            *map(delivery.accepted, LOOKUP_SCHEMAS),
            delivery.rejected().filter(col("source_name").isin(*LOOKUP_SCHEMAS)),
        ]
    )
    return results_df.select(
        "line_id",
        "source_name",
        isnull("reject_reason").alias("accepted"),
        *lookup_columns,
    )


def parse_denial_codes(lines: DataFrame) -> dict[Table, DataFrame]:
    """Parse lines into the denial-code lookup and its rejected lines, keeping the last line for each code."""
    delivery = ValidatedLines(lines, LOOKUP_LAYOUTS)
    non_null_codes = delivery.accepted("denial_codes").filter(isnotnull("denial_code"))
    latest_codes = get_first_per_key(
        non_null_codes, ["denial_code"], desc("line_id")
    ).select(*LOOKUP_SCHEMAS["denial_codes"])
    return {
        Table(LOOKUP_LAYER, "denial_codes"): latest_codes,
        Table(LOOKUP_LAYER, REJECTED_LINES): delivery.rejected(),
    }


def build_load_report(store: TableStore, layer: str = RAW_LAYER) -> DataFrame:
    """Compute control totals per source from the published tables, for reconciliation with the sender's totals."""
    control_totals = [
        _compute_control_totals(store.read(Table(layer, name)), name)
        for name in SOURCE_SCHEMAS
    ]
    rejected_df = store.read(Table(layer, REJECTED_LINES)).select(
        "source_name", lit(True).alias("rejected")
    )
    return (
        union_by_name(
            [
                *control_totals,
                rejected_df.filter(col("source_name").isin(*SOURCE_SCHEMAS)),
            ]
        )
        .groupBy("source_name")
        .agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            count("rejected").alias("rejected_rows"),
            coalesce(F.sum("null_fields"), lit(0)).alias("null_fields"),
            coalesce(F.sum("number_total"), lit(0))
            .cast("decimal(22,4)")
            .alias("number_total"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def _compute_control_totals(df: DataFrame, source: str) -> DataFrame:
    columns = SOURCE_SCHEMAS[source]
    null_flags = [isnull(name).cast("int") for name in columns]
    decimal_values = [
        coalesce(name, lit(0))
        for name, data_type in columns.items()
        if data_type.startswith("decimal")
    ]
    return df.agg(
        lit(source).alias("source_name"),
        count("*").alias("loaded_rows"),
        F.sum(reduce(add, null_flags)).alias("null_fields"),
        F.sum(reduce(add, decimal_values, lit(0)))
        .cast("decimal(28,4)")
        .alias("number_total"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    )
