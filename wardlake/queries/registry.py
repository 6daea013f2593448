"""Registry for looking up queries by name."""

from inspect import getmembers, isfunction

from wardlake.queries import ingest, lake, models, patients, reports, streams
from wardlake.queries.inputs import Query


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (ingest, lake, reports, patients, models, streams)
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
