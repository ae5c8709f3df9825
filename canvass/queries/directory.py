"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from canvass.queries import (
    checks,
    evaluation,
    features,
    linking,
    loading,
    parsing,
    scoring,
    training,
    updates,
)

QUERY_MODULES = (
    loading,
    parsing,
    linking,
    features,
    training,
    scoring,
    evaluation,
    checks,
    updates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
