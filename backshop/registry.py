"""Job discovery. Jobs are the public functions in each area's `jobs` and `streams` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

AREAS = (
    "orders",
    "inventory",
    "catalog",
    "identity",
    "notifications",
    "traffic",
    "monitoring",
    "quality",
    "insights",
    "learning",
)

Job = Callable[..., DataFrame]


def find_jobs(
    kinds: tuple[str, ...] = ("jobs", "streams"), areas: tuple[str, ...] = AREAS
) -> dict[str, Job]:
    """Return jobs of the given kinds, keyed by name. Each takes a session, an input directory and its own options."""
    module_names = [f"backshop.{area}.{kind}" for area in areas for kind in kinds]
    modules = [import_module(name) for name in module_names if find_spec(name)]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
