"""Named jobs of the library, for the command line.

Each job is a function ``(spark, folder) -> DataFrame`` over a folder of
product tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    categories,
    export_jobs,
    food_reports,
    gaps,
    label_jobs,
    mart,
    revision_jobs,
    saved_models,
    segments,
    similar,
    stream_jobs,
    training,
    word_jobs,
)

_MODULES = (
    saved_models,
    training,
    mart,
    food_reports,
    export_jobs,
    label_jobs,
    revision_jobs,
    word_jobs,
    stream_jobs,
    categories,
    similar,
    gaps,
    segments,
)

_HELPERS = {"capped_rows", "ingested_export", "ingredient_lines", "product_store", "unique_revisions",
            "complete_food", "cluster_table", "stored_model"}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and name not in _HELPERS
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "folder")
            ):
                jobs[name] = fn
    return jobs
