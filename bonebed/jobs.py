"""Discovery of batch and streaming jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bonebed import plans, streaming


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs and reports that require only a session and a data directory, keyed by name."""
    return _find_functions_by_signature("spark", "data_dir")


def discover_streaming_jobs() -> dict[str, Callable[..., StreamingQuery]]:
    """Return the jobs that stream from an inbox directory, keyed by name without the ``start_`` prefix."""
    return {
        name.removeprefix("start_"): job
        for name, job in _find_functions_by_signature(
            "spark", "inbox", "target"
        ).items()
    }


def _find_functions_by_signature(*expected_params: str) -> dict[str, Callable]:
    matches = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                params = inspect.signature(function).parameters.values()
                required_params = tuple(
                    param.name for param in params if param.default is param.empty
                )
                if (
                    required_params == expected_params
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    matches[name] = function
    return matches
