SELECT source_name, row_count FROM source_freshness
