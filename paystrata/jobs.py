"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from paystrata import plans


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`paystrata.plans` that require only ``spark`` and ``data_dir``, by name."""
    modules = [
        info.name
        for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module and _is_job(function)
    }
