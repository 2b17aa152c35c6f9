"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedhouse import plans
from feedhouse.plans import context

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in job modules that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name == context.__name__ or module_info.name.endswith("_sql"):
            continue
        for name, obj in vars(importlib.import_module(module_info.name)).items():
            is_public_func = (
                inspect.isfunction(obj)
                and obj.__module__ == module_info.name
                and not name.startswith("_")
            )
            if is_public_func and list(inspect.signature(obj).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = obj
    return jobs
