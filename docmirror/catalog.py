"""Job registry: discovers public functions that take a Spark session and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from docmirror import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, sorted by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    jobs_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
    return dict(sorted(jobs_by_name.items()))


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's optional (keyword-only) parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def read_result_sql(job: Job) -> str | None:
    """Read the job's DuckDB reference query from ``<job name>.sql`` next to its module, if any."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_job(function: Job) -> bool:
    option_names = {option.name for option in get_job_options(function)}
    required = [
        name
        for name in inspect.signature(function).parameters
        if name not in option_names
    ]
    return required == ["spark", "data_dir"]
