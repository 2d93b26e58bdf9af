"""The `@job` decorator and job discovery."""

import functools
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinefold.session import tune_session

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "streaming")


def job(function: Job) -> Job:
    """Mark a function with the signature `(spark, data_dir, **options)` as a job.

    The session is tuned before the job runs, even if the caller created it. The CLI exposes the
    job under its function name.
    """

    @functools.wraps(function)
    def wrapper(spark: SparkSession, *args, **options) -> DataFrame:
        return function(tune_session(spark), *args, **options)

    wrapper.is_job = True
    return wrapper


def discover_jobs() -> dict[str, Job]:
    """Return all catalogue jobs, keyed by function name."""
    packages = (
        importlib.import_module(f"{__package__}.{name}") for name in _JOB_PACKAGES
    )
    modules = (
        module_info.name
        for package in packages
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: value
        for module in modules
        if module.endswith((".jobs", ".steps"))
        for name, value in vars(importlib.import_module(module)).items()
        if getattr(value, "is_job", False)
    }
