"""Registry of the jobs that can be run by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from earnmark import analytics, audits, maintenance, models, plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[Job]:
    """Yield every public function whose first parameters are ``spark, source, settings``."""
    for package in (plans, maintenance, audits, analytics, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                    and list(inspect.signature(member).parameters)[:3]
                    == ["spark", "source", "settings"]
                ):
                    yield member


JOBS: dict[str, Job] = {job.__name__: job for job in _discover_jobs()}


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
