"""Registry of built-in queries by name, collected from the public functions of each package's `queries` module.

A query takes a SparkSession and a directory of exported tables, and returns a DataFrame.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "feeds",
    "models",
    "serving",
    "quality",
    "analysis",
    "streaming",
    "learning",
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        import_module(f"linepulse.{package}.queries") for package in _PACKAGES
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
