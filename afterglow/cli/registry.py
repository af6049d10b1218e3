"""Registry of reports and streaming jobs, with parsing of their command-line parameters."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from afterglow import learning, reports, streaming

Job = Callable[..., DataFrame]


def discover_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Find public functions in ``packages`` whose positional parameters are ``(spark, source)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "source"]
    }


REPORTS = discover_jobs(reports, learning)
STREAMS = discover_jobs(streaming)


def describe(job: Job) -> str:
    """Format the job's name, its ``--set`` parameters and the first line of its docstring."""
    summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
    usage = " ".join(
        [job.__name__, *(f"[--set {name}=]" for name in _get_param_parsers(job))]
    )
    return f"{usage}\n    {summary}"


def build_job_kwargs(
    job: Job, available_kwargs: Mapping[str, Any], overrides: Iterable[str]
) -> dict[str, Any]:
    """Select the ``available_kwargs`` that ``job`` accepts and apply overrides like ``limit=5``."""
    job_kwargs = {
        name: available_kwargs[name]
        for name in job.__kwdefaults__ or ()
        if name in available_kwargs
    }
    parsers = _get_param_parsers(job)
    for override in overrides:
        name, separator, text = override.partition("=")
        if name not in parsers or not separator:
            raise ValueError(
                f"{override!r} sets none of the parameters {sorted(parsers)}"
            )
        job_kwargs[name] = parsers[name](text)
    return job_kwargs


def _get_param_parsers(job: Job) -> dict[str, Callable[[str], Any]]:
    """Map each parameter that can be set from a string to its parser."""
    parsers_by_type = {
        int: int,
        float: float,
        str: str,
        str | None: str,
        Sequence[str]: _split,
    }
    types = inspect.get_annotations(job)
    keywords = job.__kwdefaults__ or ()
    return {
        name: parsers_by_type[types[name]]
        for name in keywords
        if types[name] in parsers_by_type
    }


def _split(text: str) -> list[str]:
    return text.split(",")
