"""Job discovery. A job is a public function whose first parameters are `spark, data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if (
                    is_local_function
                    and not name.startswith("_")
                    and _accepts_data_dir(member)
                ):
                    jobs[name] = member
    return jobs


def _accepts_data_dir(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
