"""Job discovery. A job is a public function that takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "plans",
    "loads",
    "intake",
    "quality",
    "reports",
    "streaming",
    "estimates",
    "predictions",
)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"tallyhouse.{package_name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: func
                for name, func in functions
                if func.__module__ == module_info.name and _is_job(func)
            }
    return jobs
