"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    unhex,
    when,
)

NULL_TOKEN = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined by '-'. Never null, and stable across runs."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_TOKEN)) for name in columns]
    return md5(concat_ws("-", *parts))


def encode_key(key: Column) -> Column:
    """Encode a string key as non-empty, collision-free binary. Surrogate keys shrink to about half their size."""
    hex_bytes = concat(lit(b"k"), unhex(key))
    text_bytes = concat(lit(b"t"), key.cast("binary"))
    return when(
        (octet_length(key) == 32) & key.rlike("^[0-9a-f]{32}"), hex_bytes
    ).otherwise(text_bytes)
