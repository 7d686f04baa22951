"""Tag models and end-to-end jobs built from the operators."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

#: Modules that hold jobs over a data folder.
JOB_MODULES = ("jobs", "refresh", "history", "reports", "marketing", "forecast")


def find_job(name: str) -> Callable:
    """The job of that name, from whichever module holds it."""
    for module in JOB_MODULES:
        found = getattr(import_module(f"{__name__}.{module}"), name, None)
        if found is not None:
            return found
    raise ValueError(f"no job named {name!r}")
