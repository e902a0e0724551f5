"""Discover report functions and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans

Report = Callable[[SparkSession, str], DataFrame]


def get_all_reports() -> dict[str, Report]:
    """Return all reports in ``tallyhouse.plans``, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: report
        for module in modules
        for name, report in discover_reports(module).items()
    }


def discover_reports(module: ModuleType) -> dict[str, Report]:
    """Return a module's public ``(spark, data_dir)`` functions, excluding ``read_*`` readers."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
