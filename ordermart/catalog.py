"""Job discovery. A job is a public function of `spark` and `data_dir` that returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "staging",
    "warehouse",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in package order."""
    return {
        name: function
        for package in JOB_PACKAGES
        for module in _import_modules(import_module(f"ordermart.{package}"))
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and _is_job(function)
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_parameter(job: Job, parameter: str) -> bool:
    """Return whether a job accepts the given parameter, such as `output_dir`."""
    return parameter in inspect.signature(job).parameters


def _import_modules(package: ModuleType) -> list[ModuleType]:
    submodules = iter_modules(package.__path__, prefix=f"{package.__name__}.")
    return [import_module(module.name) for module in submodules]


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    spec = inspect.getfullargspec(obj)
    required_args = spec.args[: len(spec.args) - len(spec.defaults or ())]
    return (
        required_args == ["spark", "data_dir"]
        and spec.annotations.get("return") is DataFrame
    )
