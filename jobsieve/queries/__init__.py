"""Every job and report as a function of a session and a data folder.

The folder is a store or a plain folder of ``<table>.parquet`` files, and is never changed: a query
that writes does so in a scratch store on top of it. Beside a query lies, where SQL can state its
result, a ``.sql`` file in DuckDB's dialect that the tests compare it with.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """The public functions of this package's subpackages, by name."""
    return {
        name: function
        for package in _list_subpackages()
        for name, function in vars(import_module(package)).items()
        if inspect.isfunction(function)
        and function.__module__ == package
        and name[0] != "_"
    }


def statement(name: str) -> str:
    """The SQL in ``<name>.sql``, with each ``${other}`` spelt out as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda other: f"(\n{statement(other[1])})", statements()[name]
    )


@cache
def statements() -> dict[str, str]:
    """The text of every ``.sql`` file, by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_subpackages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }


def _list_subpackages() -> list[str]:
    return [f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)]
