"""Onboard a site whose table names, column names, column order or types differ from the declared schemas."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df
from remitlake.sources.reader import RAW_LAYER, Sources
from remitlake.sources.schemas import SOURCE_SCHEMAS
from remitlake.storage.catalog import quote_identifier
from remitlake.storage.store import Table, TableStore

log = logging.getLogger(__name__)

_COLUMN_MAPPING_SCHEMA = (
    "source_name string, column_name string, site_table string, site_column string"
)


def onboard(
    site: Sources,
    column_mapping: Mapping[str, str],
    store: TableStore,
    layer: str = RAW_LAYER,
) -> DataFrame:
    """Atomically publish the site's seven tables as the store's sources; return a profile of every column.

    `column_mapping` maps a declared `<column>` or `<source>.<column>` to the site's column name. Values are cast
    but not cleaned. Missing columns are filled with null and extra columns are dropped, both with a warning. A
    missing table or a failed cast raises an error, and nothing is published.
    """
    conformed_tables, lineage_rows = {}, []
    for source, schema in SOURCE_SCHEMAS.items():
        site_df, site_table = site.read_undeclared(source), site.names[source]
        expected = {
            name: column_mapping.get(f"{source}.{name}", column_mapping.get(name, name))
            for name in schema
        }
        matched = {
            name: site_column
            for name, site_column in expected.items()
            if site_column in site_df.columns
        }
        missing = schema.keys() - matched.keys()
        extra = set(site_df.columns).difference(matched.values())
        if missing or extra:
            log.warning(
                "%s: missing columns %s, extra columns %s",
                site_table,
                sorted(missing),
                sorted(extra),
            )
        source_exprs = {
            name: quote_identifier(matched[name]) if name in matched else "NULL"
            for name in schema
        }
        cast_exprs = (
            f"CAST({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
        conformed_tables[Table(layer, source)] = site_df.selectExpr(*cast_exprs)
        lineage_rows += [
            (source, name, site_table, matched.get(name)) for name in schema
        ]
    store.replace(conformed_tables)
    profile = profile_columns(Sources.from_store(store, layer))
    return (
        create_local_df(store.spark, lineage_rows, _COLUMN_MAPPING_SCHEMA)
        .join(profile, ["source_name", "column_name"], "left")
        .fillna(0)
    )


def profile_columns(sources: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of each non-empty source in a single scan."""
    unpivoted_df = union_by_name(
        sources.read(source)
        .selectExpr(
            f"'{source}' AS source_name",
            *(f"string({name}) AS {name}" for name in schema),
        )
        .unpivot("source_name", list(schema), "column_name", "value")
        for source, schema in SOURCE_SCHEMAS.items()
    )
    return (
        unpivoted_df.groupBy("source_name", "column_name", "value")
        .count()
        .groupBy("source_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
