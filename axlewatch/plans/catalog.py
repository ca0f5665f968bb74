"""Discovery of the named queries."""

import inspect

from axlewatch.plans import (
    evaluation,
    lake,
    live,
    scoring,
    shipments,
    streams,
    topics,
    training,
    warehouse,
)
from axlewatch.plans.workspace import Query

_MODULES = (
    live,
    streams,
    topics,
    warehouse,
    lake,
    training,
    scoring,
    evaluation,
    shipments,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
