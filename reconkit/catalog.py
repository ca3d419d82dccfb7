"""Job registry and the reference SQL that defines each job's expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from reconkit import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (plans, streaming)


def jobs() -> dict[str, Job]:
    """Discover public functions in ``plans`` and ``streaming`` that take ``spark, data_dir``."""
    jobs_by_name = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job_function(member) and member.__module__ == module_info.name:
                    jobs_by_name[name] = member
    return jobs_by_name


def _is_job_function(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def get_reference_queries() -> dict[str, str]:
    """Return DuckDB SQL for each deterministic job, querying views named after the input tables."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _JOB_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
