"""Job discovery. Each job is identified by the name ``<module>.<job>``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from martkit import plans, streaming
from martkit.sources.catalog import CatalogTable
from martkit.sources.keyed import KeyedTable
from martkit.sources.tables import Stage, Table
from martkit.streaming.files import FileStream

_HELPER_MODULES = ("audit", "files", "weblog")


def discover_queries() -> dict[str, Callable]:
    """Return the query jobs: functions whose leading parameters are ``(spark, data_dir)``."""
    return dict(_find_functions_by_signature("spark", "data_dir"))


def discover_loads() -> dict[str, Callable]:
    """Return the load jobs: functions that take a warehouse, including streaming ingestion."""
    load_jobs = {
        name: job
        for name, job in _find_functions_by_signature("warehouse")
        if not _returns_table(job)
    }
    for module in _iter_job_modules():
        for member in vars(module).values():
            if isinstance(member, FileStream):
                load_jobs[f"{_short_name(module)}.{member.name}"] = member.drain
    return load_jobs


def _find_functions_by_signature(
    *leading_params: str,
) -> Iterator[tuple[str, Callable]]:
    for module in _iter_job_modules():
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public_local = (
                func.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_local
                and tuple(inspect.signature(func).parameters)[: len(leading_params)]
                == leading_params
            ):
                yield f"{_short_name(module)}.{name}", func


def _returns_table(func: Callable) -> bool:
    return_type = inspect.signature(func).return_annotation
    return inspect.isclass(return_type) and issubclass(
        return_type, (Table, CatalogTable, KeyedTable, Stage)
    )


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            if module_info.name not in _HELPER_MODULES:
                yield importlib.import_module(f"{package.__name__}.{module_info.name}")


def _short_name(module: ModuleType) -> str:
    return module.__name__.rpartition(".")[2]
