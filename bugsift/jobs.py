"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from bugsift import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs listed in ``JOBS`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def writes_own_output(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job writes its own tables or files, indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
