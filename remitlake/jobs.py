"""Job registry, keyed by name. A job takes a SparkSession and a Parquet source directory, and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "reports",
    "analytics",
    "streaming",
    "ml",
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for package in _PACKAGES
    for name, function in getmembers(
        import_module(f"remitlake.{package}.jobs"), isfunction
    )
    if list(signature(function).parameters)[:2] == ["spark", "source_dir"]
}
