"""Discover the jobs and reports that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

AREAS = ("bank", "staff", "clinic", "audits", "plans", "streaming", "models", "steps")

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's functions whose only required parameters are ``spark`` and ``source``."""
    package = import_module(f"{__package__}.{area}")
    module_infos = iter_modules(package.__path__, f"{package.__name__}.")
    modules = (import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def _is_query(function: Query) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]
