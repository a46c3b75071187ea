"""Registry of jobs that require only a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]
_REQUIRED_JOB_PARAMS = ["spark", "data_dir"]

PACKAGES = "models plans sources sinks delivery stores quality analytics streaming learning".split()


def all_jobs() -> dict[str, Job]:
    """Return the jobs from each package's ``jobs`` module, keyed by name."""
    modules = (import_module(f"stagedoor.{package}.jobs") for package in PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ] == _REQUIRED_JOB_PARAMS
