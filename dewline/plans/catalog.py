"""Catalog of predefined queries and the tables that jobs persist in a store, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dewline.jobs import cleanup, collector, dashboard, loading, upkeep, watering
from dewline.plans import (
    history,
    learning,
    live,
    messages,
    panels,
    retirement,
    sprinklers,
    storage,
    terrain,
)
from dewline.sources.tables import MEASUREMENT_DUMPS, MESSAGES, Table
from dewline.streaming import commands, feed
from dewline.streaming import panels as live_panels

_PLAN_MODULES = (
    messages,
    storage,
    panels,
    sprinklers,
    retirement,
    history,
    terrain,
    learning,
    live,
)
_JOB_MODULES = (
    loading,
    collector,
    cleanup,
    dashboard,
    watering,
    upkeep,
    feed,
    commands,
    live_panels,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _PLAN_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

STORED_TABLES: dict[str, Table] = {
    table.name: table
    for module in _JOB_MODULES
    for table in vars(module).values()
    if isinstance(table, Table) and table not in (MESSAGES, MEASUREMENT_DUMPS)
}
