"""Registry of all runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mimicwatch.plans import (
    alerting,
    collecting,
    hunting,
    loading,
    monitoring,
    reporting,
    sharing,
    streams,
    tuning,
)

_MODULES = (
    collecting,
    loading,
    alerting,
    sharing,
    streams,
    monitoring,
    tuning,
    reporting,
    hunting,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
