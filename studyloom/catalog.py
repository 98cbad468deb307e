"""The library's queries and reports by name."""

import importlib
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "jobs",
    "streaming",
    "reports",
    "audits",
    "plans",
    "matching",
    "models",
    "sources",
    "operators",
    "functions",
)
_REPORT_MODULES = (
    "learners",
    "cohorts",
    "opportunities",
    "engagement",
    "campaigns",
    "estimates",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The functions of a session and a source folder, from every package's ``queries`` module."""
    return _get_public_functions(
        f"studyloom.{package}.queries" for package in _QUERY_PACKAGES
    )


def all_reports() -> dict[str, Callable[..., DataFrame]]:
    """The reports that need nothing but tables."""
    reports = _get_public_functions(
        f"studyloom.reports.{module}" for module in _REPORT_MODULES
    )
    return {
        name: report
        for name, report in reports.items()
        if all(
            report.__annotations__[table] is DataFrame
            for table in get_input_tables(report)
        )
    }


def get_input_tables(report: Callable[..., DataFrame]) -> list[str]:
    """A report's required parameters, which are named after the tables that it reads."""
    parameters = inspect.signature(report).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _get_public_functions(
    modules: Iterable[str],
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and member.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
